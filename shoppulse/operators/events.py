"""App event logs (bodies without ``start``) as typed rows: page views, item
displays, user actions and errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import jsonvalue as J

KINDS = ("page", "display", "action", "error")
_MEMBERS = ", ".join(f"{name}: variant" for name in ("common", "start", "ts", "page", "displays", "actions", "err"))


def event_bodies(messages: DataFrame) -> DataFrame:
    """The event messages with their parsed ``body``, ``mid`` (null unless it
    was sent as text), ``ts`` and ``decodable``: whether there is a ``mid`` and
    ``ts`` is a JSON integer."""
    body = F.col("_event")
    parsed = J.with_object(messages, "value", _MEMBERS, "_event").where(
        body.isNotNull() & body.getField("start").isNull())
    mid, ts = J.node(body.getField("common"), "$.mid"), body.getField("ts")
    return parsed.select(*messages.columns, body.alias("body"), F.when(J.is_string(mid), J.as_text(mid)).alias("mid"),
                         J.as_type(ts, "$", "bigint").alias("ts"), (J.is_string(mid) & J.is_integer(ts)).alias("decodable"))


def event_details(events: DataFrame) -> DataFrame:
    """One row per page view, displayed item, action and error of decodable
    :func:`event_bodies`.

    Adds ``kind, pos, page_id, name, item`` and ``ts`` to the other columns.
    ``pos`` is the place in the body's list, 0 for pages and errors; ``name``
    is the page, the type of display, the action or the error code.  An action
    has its own ``ts``.
    """
    body = F.col("body")
    page, err = body.getField("page"), body.getField("err")

    def row(kind: str, pos: Column, name: Column, item: Column, ts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), name.alias("name"),
                        item.alias("item"), ts.alias("ts"))

    def rows(kind: str, member: str, name: str, ts) -> Column:
        found = J.as_type(body.getField(member), "$", "array<variant>")
        return F.coalesce(F.transform(found, lambda e, i: row(
            kind, i, J.as_text(e, f"$.{name}"), J.as_text(e, "$.item"), ts(e))), F.array())

    nothing = F.lit(None).cast("string")
    single = F.array_compact(F.array(
        F.when(J.is_object(page), row("page", F.lit(0), J.as_text(page, "$.page_id"), J.as_text(page, "$.item"), F.col("ts"))),
        F.when(J.is_object(err), row("error", F.lit(0), J.as_text(err, "$.error_code"), nothing, F.col("ts")))))
    found = F.concat(single, rows("display", "displays", "display_type", lambda e: F.col("ts")),
                     rows("action", "actions", "action_id", lambda e: J.as_type(e, "$.ts", "bigint")))
    kept = [c for c in events.columns if c not in ("body", "ts", "decodable", "value")]
    return events.where("decodable").select(
        *kept, J.as_text(page, "$.page_id").alias("page_id"), F.explode(found).alias("_row")).select(
        *kept, "page_id", "_row.*")


def product_contacts(events: DataFrame) -> DataFrame:
    """``sku_id, stage, who``: devices that were ``shown`` a product in a list,
    ``viewed`` its page or ``carted`` it, one row per event.

    An item is a product if its type is ``sku_id`` and it is written in digits.
    """
    body = F.col("body")
    page = body.getField("page")

    def contact(stage: str, e: Column, counts: Column) -> Column:
        item = J.as_text(e, "$.item")
        known = (J.as_text(e, "$.item_type") == "sku_id") & item.rlike("^[0-9]+$")
        return F.when(counts & known, F.struct(F.lit(stage).alias("stage"), item.try_cast("bigint").alias("sku_id")))

    def contacts(stage: str, member: str, counts) -> Column:
        found = J.as_type(body.getField(member), "$", "array<variant>")
        return F.coalesce(F.transform(found, lambda e: contact(stage, e, counts(e))), F.array())

    found = F.concat(
        F.array(contact("viewed", page, J.as_text(page, "$.page_id") == "good_detail")),
        contacts("shown", "displays", lambda e: F.lit(True)),
        contacts("carted", "actions", lambda e: J.as_text(e, "$.action_id") == "cart_add"))
    return events.where(F.col("mid").isNotNull()).select(
        F.col("mid").alias("who"), F.explode(F.array_compact(found)).alias("_contact")).select(
        "_contact.sku_id", "_contact.stage", "who").where(F.col("sku_id").isNotNull())
