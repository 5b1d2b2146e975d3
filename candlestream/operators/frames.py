"""Landed kline frames: parse, keep klines, validate, subscribe, name and flatten into wire strings.

A frame is JSON text ``{"data": {"s": <pair>, "k": {"t", "T", "o", "h", "l", "c", "v", "q", "n", "x", ...}}}``.
Frames are parsed once into a Variant, and every later step reads typed paths of it, so no step re-parses text.
Variant paths are case-sensitive, which keeps ``t``/``T``, ``l``/``L``, ``v``/``V`` and ``q``/``Q`` apart.

Each frame gets exactly one outcome, tested in this order: ``malformed`` (not one JSON document), ``ignored``
(no ``data.k``), ``rejected`` (cannot become a wire record), ``unsubscribed`` (pair and interval not watched) and
``accepted``. All steps are narrow projections and filters; the only joins are with the watch list and the symbol
map, both small dimensions broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestream.functions.text import MAX_EPOCH_MS, epoch_ms_text, time_text

MALFORMED = "malformed"
IGNORED = "ignored"
REJECTED = "rejected"
UNSUBSCRIBED = "unsubscribed"
ACCEPTED = "accepted"
OUTCOMES = (MALFORMED, IGNORED, REJECTED, UNSUBSCRIBED, ACCEPTED)

# The six decimal strings of a kline, in wire order, and the names they get.
MEASURE_KEYS = (("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume"), ("q", "quote_volume"))
NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
# Decimal text a preview reads as a number: sign, digits with an optional point, an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

FRAME_COLUMNS = ("recv_seq", "received_at", "value")


def parse_document(text: Column) -> Column:
    """The Variant of ``text`` when it is exactly one JSON document (white space around allowed), else NULL.

    The parser stops after the first document and ignores what follows, so the text is parsed inside an object
    and read through inside an array: content after the document breaks at least one of the two wrappers. Duplicate
    keys fail the parser, bare NaN and Infinity fail both.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    in_array_ok = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(in_array_ok, F.try_variant_get(in_object, "$.x", "variant"))


def _path(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _kind(doc: Column, path: str) -> Column:
    """JSON type at ``path``: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, OBJECT<..>, VOID for null, MISSING."""
    return F.coalesce(F.schema_of_variant(_path(doc, path)), F.lit("MISSING"))


def _is_number(kind: Column) -> Column:
    return F.substring_index(kind, "(", 1).isin(*NUMBER_KINDS)


def parsed_frames(frames: DataFrame) -> DataFrame:
    """Frames with ``doc`` (the Variant, NULL when malformed) and ``valid``."""
    # Parsing is the costly step; producing the document from a one-row generator keeps later filters on it (valid,
    # stage, outcome) from being pushed below the parse and substituting, so repeating, the parse inside the filter.
    doc = F.explode(F.array(parse_document(F.col("value")))).alias("doc")
    return frames.select("*", doc).withColumn("valid", F.col("doc").isNotNull())


def parse_frames(frames: DataFrame) -> DataFrame:
    """One row per frame: its receive sequence and whether its text is valid JSON."""
    return parsed_frames(frames).select("recv_seq", "valid")


def _has_kline(doc: Column) -> Column:
    """True when ``data`` is an object holding the key ``k``, whatever its value (JSON null included)."""
    return F.coalesce(_path(doc, "$.data.k").isNotNull(), F.lit(False))


def classified_frames(frames: DataFrame) -> DataFrame:
    """Every frame with the fields a wire record needs and ``stage``: the outcome before the subscription test.

    ``stage`` is malformed, ignored, rejected or ``valid_kline``; ``reject_reason`` names the first failed rule of a
    rejected frame. The fields are typed paths of the one parse.
    """
    doc = F.col("doc")
    fields = {
        "symbol": F.try_variant_get(doc, "$.data.s", "string"),
        "t_ms": F.try_variant_get(doc, "$.data.k.t", "double"),
        "close_ms": F.try_variant_get(doc, "$.data.k.T", "double"),
        **{name: F.try_variant_get(doc, f"$.data.k.{key}", "string") for key, name in MEASURE_KEYS},
        "n": _path(doc, "$.data.k.n"),
        "x": _path(doc, "$.data.k.x"),
    }
    staged = parsed_frames(frames).withColumns({**fields, "is_kline": _has_kline(doc)})

    # Only an object has a key "t". The kind of all of data.k lists its every field, so it is asked for last.
    k_is_object = _path(doc, "$.data.k.t").isNotNull() | _kind(doc, "$.data.k").startswith("OBJECT")
    reason = F.when(_kind(doc, "$.data.s") != F.lit("STRING"), F.lit("data.s is not a string")).when(
        ~k_is_object, F.lit("data.k is not an object")
    )
    for key, ms in (("t", "t_ms"), ("T", "close_ms")):
        reason = reason.when(~_is_number(_kind(doc, f"$.data.k.{key}")), F.lit(f"k.{key} is not a number")).when(
            ~F.col(ms).between(0.0, float(MAX_EPOCH_MS)), F.lit(f"k.{key} is out of the epoch millisecond range")
        )
    for key, _ in MEASURE_KEYS:
        reason = reason.when(_kind(doc, f"$.data.k.{key}") != F.lit("STRING"), F.lit(f"k.{key} is not a string"))

    stage = (
        F.when(~F.col("valid"), F.lit(MALFORMED))
        .when(~F.col("is_kline"), F.lit(IGNORED))
        .when(F.col("reject_reason").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit("valid_kline"))
    )
    return staged.withColumn("reject_reason", F.when(F.col("is_kline"), reason)).select(
        *FRAME_COLUMNS, "valid", stage.alias("stage"), "reject_reason", *fields,
        trades_text(F.col("n")).alias("trades"), closed_text(F.col("x")).alias("is_closed"))


def kept_frames(classified: DataFrame) -> DataFrame:
    """Classified frames with only what ``flatten_frames`` and ``frame_rejects`` read, to be stored between the two:
    the raw text of rejected frames alone, and no Variants."""
    raw = F.when(F.col("stage") == F.lit(REJECTED), F.col("value"))
    return classified.withColumn("value", raw).drop("valid", "n", "x")


def kline_filter(frames: DataFrame) -> DataFrame:
    """Valid frames whose ``data`` object holds the key ``k``; the frame columns unchanged."""
    parsed = parsed_frames(frames)
    return parsed.where(F.col("valid") & _has_kline(F.col("doc"))).select(*FRAME_COLUMNS)


def wire_validation(classified: DataFrame) -> DataFrame:
    """One row per kline frame: whether it can become a wire record, and else why not."""
    return classified.where(F.col("stage").isin(REJECTED, "valid_kline")).select(
        "recv_seq", (F.col("stage") == F.lit("valid_kline")).alias("accepted"), "reject_reason"
    )


def frame_rejects(classified: DataFrame) -> DataFrame:
    """Kline frames that cannot be published, with their raw text and the failed rule."""
    return classified.where(F.col("stage") == F.lit(REJECTED)).select(*FRAME_COLUMNS, "reject_reason")


def watched_streams(watch_list: DataFrame) -> DataFrame:
    """Distinct (pair, candle length in ms) keys of the watch list."""
    keys = watch_list.select(
        F.col("symbol").alias("_w_symbol"),
        (F.col("interval_seconds").cast("double") * F.lit(1000.0)).alias("_w_span"),
    ).distinct()
    return keys


def _subscription_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("_f_symbol", F.upper("symbol")).withColumn(
        "_f_span", F.col("close_ms") - F.col("t_ms") + F.lit(1.0)
    )


def with_subscription(classified: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Adds ``outcome``: the final outcome of each frame, ``unsubscribed`` or ``accepted`` for valid klines.

    A valid kline is subscribed when the upper-cased pair and the candle length ``T - t + 1`` match a watch list
    row. The watch keys are distinct, so the left join adds no rows.
    """
    watched = watched_streams(watch_list)
    joined = _subscription_keys(classified).join(
        watched,
        (F.col("_f_symbol") == F.col("_w_symbol"))
        & (F.col("_f_span") == F.col("_w_span"))
        & (F.col("stage") == F.lit("valid_kline")),
        "left",
    )
    outcome = F.when(F.col("stage") != F.lit("valid_kline"), F.col("stage")).when(
        F.col("_w_symbol").isNull(), F.lit(UNSUBSCRIBED)
    ).otherwise(F.lit(ACCEPTED))
    return joined.withColumn("outcome", outcome).drop("_f_symbol", "_f_span", "_w_symbol", "_w_span")


def subscribed_klines(classified: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Valid klines of watched streams, as classified rows (a semi join: watched keys never add rows)."""
    valid = _subscription_keys(classified.where(F.col("stage") == F.lit("valid_kline")))
    watched = watched_streams(watch_list)
    kept = valid.join(
        watched, (F.col("_f_symbol") == F.col("_w_symbol")) & (F.col("_f_span") == F.col("_w_span")), "left_semi"
    )
    return kept.drop("_f_symbol", "_f_span")


def subscription_filter(classified: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Accepted frames of watched streams, with the frame columns unchanged."""
    return subscribed_klines(classified, watch_list).select(*FRAME_COLUMNS)


def resolve_names(df: DataFrame, symbol_map: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Adds ``asset_name`` and ``mapped``: the exact symbol-map entry of the pair, else the lower-cased pair."""
    names = symbol_map.select(F.col("symbol").alias("_m_symbol"), F.col("asset_name").alias("_m_name"))
    joined = df.join(names, F.col(symbol) == F.col("_m_symbol"), "left")
    return joined.withColumn("asset_name", F.coalesce(F.col("_m_name"), F.lower(F.col(symbol)))).withColumn(
        "mapped", F.col("_m_symbol").isNotNull()
    ).drop("_m_symbol", "_m_name")


def asset_names(classified: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """One row per distinct pair symbol of accepted frames: its asset name, whether mapped, and its frame count."""
    counts = (
        classified.where(F.col("stage") == F.lit("valid_kline"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("frames"))
    )
    return resolve_names(counts, symbol_map).select("symbol", "asset_name", "mapped", "frames")


def trades_text(n: Column) -> Column:
    """The trade count as text; 'None' when missing or JSON null."""
    return F.coalesce(F.try_variant_get(n, "$", "string"), F.lit("None"))


def closed_text(x: Column) -> Column:
    """The closed flag as lower-case text; 'none' when missing or JSON null."""
    return F.coalesce(F.lower(F.try_variant_get(x, "$", "string")), F.lit("none"))


def record_id() -> Column:
    """A fresh random UUID text per record."""
    return F.expr("uuid()")


def wire_strings(named: DataFrame, ids: Column | None = None) -> DataFrame:
    """The 13 wire strings of named, valid klines, with ``recv_seq`` first; ``ids`` defaults to fresh UUIDs."""
    return named.select(
        "recv_seq",
        (record_id() if ids is None else ids).alias("id"),
        "asset_name",
        *[F.col(name) for _, name in MEASURE_KEYS],
        "trades",
        "is_closed",
        epoch_ms_text(F.col("t_ms")).alias("timestamp"),
        epoch_ms_text(F.col("close_ms")).alias("close_time"),
        time_text(F.col("received_at")).alias("collected_at"),
    )


def flatten_frames(
    classified: DataFrame, watch_list: DataFrame, symbol_map: DataFrame, ids: Column | None = None
) -> DataFrame:
    """One row of 13 wire strings per accepted, subscribed frame."""
    return wire_strings(resolve_names(subscribed_klines(classified, watch_list), symbol_map), ids)


def _decimal_double(text: Column) -> Column:
    """Decimal text as the nearest DOUBLE; NULL for other text and for values beyond the double range."""
    d = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def ohlcv_preview(classified: DataFrame) -> DataFrame:
    """Ten-field OHLCV records of accepted frames whose six measures all read as decimal numbers."""
    measures = {name: _decimal_double(F.col(name)) for _, name in MEASURE_KEYS}
    all_numbers = F.lit(True)
    for m in measures.values():
        all_numbers = all_numbers & m.isNotNull()
    return classified.where((F.col("stage") == F.lit("valid_kline")) & all_numbers).select(
        "recv_seq",
        epoch_ms_text(F.col("t_ms")).alias("timestamp"),
        measures["open"].alias("open"),
        measures["high"].alias("high"),
        measures["low"].alias("low"),
        measures["close"].alias("close"),
        measures["volume"].alias("volume"),
        epoch_ms_text(F.col("close_ms")).alias("close_time"),
        measures["quote_volume"].alias("quote_volume"),
        F.try_variant_get(F.col("n"), "$", "bigint").alias("trades"),
        F.try_variant_get(F.col("x"), "$", "boolean").alias("is_closed"),
    )


PREVIEW_FIELDS = (
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "trades",
    "is_closed",
)


def ohlcv_json(preview: DataFrame) -> DataFrame:
    """Each preview record as one line of JSON, every key present and NULL written as null."""
    record = F.struct(*[F.col(c) for c in PREVIEW_FIELDS])
    return preview.select("recv_seq", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def frame_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """One row per outcome, all five present: a single conditional aggregation, unpivoted."""
    counts = outcomes.agg(*[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES])
    stack = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.selectExpr(f"stack({len(OUTCOMES)}, {stack}) as (outcome, frames)")


def stream_coverage(classified: DataFrame, watch_list: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """What each watched stream has delivered: frames, candles and the latest receipt, also for silent streams, with
    the asset name that the symbol map has for exactly this pair. Copies of a landed row count once."""
    seen = _subscription_keys(classified.where(F.col("stage") == F.lit("valid_kline")))
    delivered = seen.groupBy("_f_symbol", "_f_span").agg(
        F.count_distinct("recv_seq").alias("frames"), F.count_distinct("t_ms").alias("candles"),
        F.max("received_at").alias("last_received_at"))
    names = symbol_map.select(F.col("symbol").alias("_m_symbol"), "asset_name")
    span = F.col("interval_seconds").cast("double") * F.lit(1000.0)
    joined = watch_list.join(
        delivered, (F.col("symbol") == F.col("_f_symbol")) & (span == F.col("_f_span")), "left"
    ).join(names, F.col("symbol") == F.col("_m_symbol"), "left")
    return joined.select(
        "stream", "symbol", "kline_interval", "asset_name", F.coalesce("frames", F.lit(0).cast("long")).alias("frames"),
        F.coalesce("candles", F.lit(0).cast("long")).alias("candles"), "last_received_at")


def remap_fallback_names(table: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Rewrites stored asset names that are a lower-cased fallback of a symbol the map now names.

    A stored name ``n`` is a fallback when it equals ``lower(symbol)`` for a map entry whose asset name differs.
    The map is case-sensitive, so several entries can share one lower-cased form; a name is rewritten only when
    all of them agree on the new name, and never when ``n`` is itself a mapped asset name. ``remapped_from`` keeps
    the old name of rewritten rows and is NULL elsewhere. Spark picks the join by the map's size.
    """
    fallbacks = (
        symbol_map.select(F.lower("symbol").alias("_fallback"), F.col("asset_name").alias("_name"))
        .where(F.col("_fallback") != F.col("_name"))
        .groupBy("_fallback")
        .agg(F.min("_name").alias("_name"), F.count_distinct("_name").alias("_names"))
        .where(F.col("_names") == F.lit(1))
    )
    mapped = symbol_map.select(F.col("asset_name").alias("_mapped")).distinct()
    remap = fallbacks.join(mapped, F.col("_fallback") == F.col("_mapped"), "left_anti").select("_fallback", "_name")
    joined = table.join(remap, F.col("asset_name") == F.col("_fallback"), "left")
    columns = [F.coalesce(F.col("_name"), F.col("asset_name")).alias(c) if c == "asset_name" else F.col(c)
               for c in table.columns]
    return joined.select(*columns, F.when(F.col("_name").isNotNull(), F.col("asset_name")).alias("remapped_from"))
