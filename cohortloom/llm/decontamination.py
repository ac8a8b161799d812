"""Finding benchmark items in documents, even with other numbers, names or units, in DataFrame functions alone.

Both sides become templates: tokens are lower-cased, punctuation goes, and numbers, names and units turn into typed
placeholders. Windows of the templates are hashed and joined. The windows that line up with an item at one place in a
document are a match, which counts if it is long enough and fills the slots consistently: what is one value in the
item is one value in the document, and the other way round.

A value may have several tokens, like "Mary Ann" or "twenty five". A text with such runs gets a second reading, in which
each run is one slot, and any reading of a document may match any reading of an item. The length of a match is always
counted in the item's single tokens.

A phrase may be in many items and in many documents. So documents that hit the same windows, at the same distances and
with the same values, are matched with the items only once.

A name is a capitalised word. Items are also indexed with their names as plain words, to find copies in a single case.
An item that is shorter than a window is one window. Null and empty texts match nothing, on either side, and so does an
empty benchmark. Every row is answered, and items with the same text count as one, under the least ``item_id``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.documents import (
    KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_by_key,
)
from cohortloom.operators.salting import balanced_join, salted_join
from cohortloom.storage.folders import materialize, scratch_scope

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%°]"
# Spelled-out numbers, units of measure, and common sentence starters that should not be treated as names.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
_UNITS = """% $ € £ ¥ ° percent dollar dollars euro euros cent cents pound pounds mm cm km meter meters metre metres
    centimeter centimeters kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles mph
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz lb lbs ml liter liters litre litres gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years degree degrees""".split()
_SENTENCE_STARTERS = """a an the this that these those each every if when where what which who why how in on at of for from with
    by to as and but or so then after before there it he she they we you is are was were do does did""".split()
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_GAP, _WORD_END = r"[\s-]++", r"(?![\p{L}\p{M}])"
_NUMERAL = (
    rf"(?:\p{{N}}++(?:[.,]\p{{N}}++)*+|(?i:{'|'.join(_NUMBER_WORDS)}){_WORD_END})"
)
_NAME_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(_NUMBER_WORDS + _UNITS + _SENTENCE_STARTERS)}){_WORD_END})[\p{{L}}\p{{M}}]++"
_NUMBER_RUN = (
    rf"{_NUMERAL}(?:(?:(?<=(?i:hundred|thousand)){_GAP}(?i:and))?{_GAP}{_NUMERAL})++"
)
_NAME_RUN = rf"{_NAME_WORD}(?:{_GAP}{_NAME_WORD})++"
# Cap the document prefilter at 2^20 64-bit words, regardless of benchmark size.
_FILTER_SHIFT = 64 - 20


class MatchConfig(NamedTuple):
    """Thresholds for matching a document to a benchmark item.

    A match consists of windows of ``window`` tokens and must cover ``min_tokens`` of the item, or all of a shorter
    item. Items below ``min_item_tokens`` are skipped because such short phrases are too common. A window with fewer
    than ``min_literals`` non-placeholder tokens must also match on its slot values. ``min_consistency`` is the minimum
    fraction of a match's distinct slot value pairs that a one-to-one mapping could explain.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_literals: int = 3
    min_consistency: float = 0.75


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of matched items (``n_items``) for each row.

    ``item_id``, ``matched_tokens`` and ``reparameterised`` (whether slot values differ) describe the longest match.
    """
    leaks = _find_leaks(documents, benchmark, matching)
    return (
        select_keyed_texts(documents)
        .drop("text")
        .join(leaks, KEY, "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("matched_tokens").alias("matched_tokens"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    return exclude_by_key(documents, _find_leaks(documents, benchmark, matching))


def _normalize_token(token: Column, with_names: bool) -> Column:
    word = F.lower(token)
    by_lookup = (
        F.when(word.isin(_NUMBER_WORDS), _NUMBER)
        .when(word.isin(_UNITS), _UNIT)
        .otherwise(word)
    )
    by_pattern = F.when(token.rlike(f"^{_NUMERAL}"), _NUMBER).otherwise(
        _NAME if with_names else word
    )
    return (
        F.when(word.isin(_NUMBER_WORDS + _UNITS + _SENTENCE_STARTERS), by_lookup)
        .when(token.rlike(rf"^(?:\p{{N}}|\p{{Lu}}\p{{Ll}}|\w++{_GAP})"), by_pattern)
        .otherwise(word)
    )


def _build_token_windows(
    texts: DataFrame, widths: list[int], with_names: bool = True
) -> DataFrame:
    """Return one row per sliding window with ``start``, ``width``, ``hash``, ``tokens`` and ``form``.

    ``reading`` and ``length`` are the index and token count of the tokenization the window comes from.

    Materialize the result before applying a higher-order function to it. Otherwise Spark buffers all windows of a
    text, each with the full token array it is sliced from.
    """
    run_pattern = f"{_NUMBER_RUN}|{_NAME_RUN}" if with_names else _NUMBER_RUN
    tokenizations = [
        F.regexp_extract_all("text", F.lit(pattern), 0)
        for pattern in (_TOKEN_PATTERN, f"{run_pattern}|{_TOKEN_PATTERN}")
    ]
    start = F.col("start")
    template = F.col("template")
    window_structs = [
        F.struct(
            F.lit(width).alias("width"),
            F.xxhash64(
                *[F.get(template, start + offset) for offset in range(width)]
            ).alias("hash"),
        )
        for width in widths
    ]
    return (
        texts.select(
            "*",
            F.posexplode(F.array_distinct(F.array(*tokenizations))).alias(
                "reading", "tokens"
            ),
        )
        .withColumn(
            "template",
            F.transform("tokens", lambda token: _normalize_token(token, with_names)),
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.array_size(template))))
        .withColumn(
            "window",
            (
                window_structs[0]
                if len(window_structs) == 1
                else F.explode(F.array(*window_structs))
            ),
        )
        .select("*", "window.*")
        .where(start + F.col("width") <= F.array_size(template))
        .withColumn("length", F.array_size(template))
        .withColumns(
            {"tokens": _slice_window("tokens"), "form": _slice_window("template")}
        )
        .drop("text", "window", "template")
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _placeholder_values() -> Column:
    """Return the normalized values of a window's placeholders, in order."""
    values = F.zip_with(
        "tokens",
        "form",
        lambda token, form: F.when(form.startswith("<"), F.lower(token)),
    )
    return F.transform(
        F.array_compact(values), lambda value: F.regexp_replace(value, _GAP, " ")
    )


def _covered_tokens() -> Column:
    """Return the individual tokens a window covers, as (position in the tokenization, index within the run) pairs."""

    def expand_token(token: Column, offset: Column) -> Column:
        subtoken_indices = F.sequence(
            F.lit(1), F.regexp_count(token, F.lit(_TOKEN_PATTERN))
        )
        return F.transform(
            subtoken_indices, lambda index: F.array(F.col("start") + offset, index)
        )

    return F.flatten(F.transform("tokens", expand_token))


def _build_item_windows(
    benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return the token windows of the benchmark items and the distinct window widths."""
    items = materialize(
        benchmark.select("item_id", text_or_empty())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {
                "item": F.xxhash64("text"),
                "item_tokens": F.regexp_count("text", F.lit(_TOKEN_PATTERN)),
            }
        )
        .where(F.col("item_tokens") >= max(matching.min_item_tokens, 1))
    )

    def build_all_windows(widths: list[int]) -> DataFrame:
        combined = _build_token_windows(items, widths).union(
            _build_token_windows(items, widths, with_names=False)
        )
        # Equal-length tokenizations of an item have the same token boundaries, so their windows can be aggregated.
        with_length = combined.withColumnRenamed("length", "item_length")
        return with_length.where(F.col("item_length") >= matching.min_item_tokens)

    effective_width = F.least("item_length", F.lit(matching.window))
    width_rows = build_all_windows([1]).select(effective_width).distinct().collect()
    widths = sorted({matching.window, *(width for (width,) in width_rows)})
    materialized = materialize(
        build_all_windows(widths).where(F.col("width") == effective_width)
    )
    windows = materialized.withColumns(
        {"item_start": F.col("start"), "item_slots": _placeholder_values()}
    )
    columns = (
        "hash",
        "form",
        "item",
        "item_id",
        "item_tokens",
        "item_length",
        "item_start",
        "item_slots",
    )
    return (
        materialize(
            windows.select(*columns, _covered_tokens().alias("covered")).distinct()
        ),
        widths,
    )


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Prefilter document windows with a single-hash Bloom filter of the items. Rejected windows are never shuffled."""
    word_index = F.shiftright("hash", _FILTER_SHIFT)
    bit_index = F.col("hash").bitwiseAND(63).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    ).alias("bits")
    bloom_filter = item_windows.groupBy(word_index.alias("word")).agg(bitmask)
    candidates = materialize(
        _build_token_windows(texts, widths)
        .join(
            F.broadcast(bloom_filter),
            (word_index == F.col("word")) & (F.getbit("bits", bit_index) == 1),
        )
        .select(*KEY, "reading", "hash", "form", "start", "tokens")
    )
    return candidates.withColumn("slots", _placeholder_values()).drop("tokens")


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per contaminated document ``KEY``."""
    with scratch_scope() as persist_result:
        item_windows, widths = _build_item_windows(benchmark, matching)
        candidates = _find_candidate_windows(
            select_keyed_texts(documents).drop("doc_id"), item_windows, widths
        )
        hits = materialize(
            _with_hit_fingerprint(
                balanced_join(
                    candidates, item_windows.select("hash").distinct(), ["hash"], "semi"
                )
            )
        )
        fingerprints = hits.select(*KEY, "trace").distinct()
        matches = _matches(
            materialize(hits.drop(*KEY).distinct()), item_windows, matching
        )
        return persist_result(
            salted_join(fingerprints, matches, ["trace"]).drop("trace")
        )


def _with_hit_fingerprint(hits: DataFrame) -> DataFrame:
    """Make ``start`` relative to each tokenization's first hit and add ``trace``, a 128-bit hash of a document's hits."""
    by_document = Window.partitionBy(*KEY)
    by_tokenization = Window.partitionBy(*KEY, "reading")
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), "reading", "start", "form", "slots")).over(
            by_document
        )
        for seed in (0, 1)
    ]
    relative_hits = hits.distinct().withColumn(
        "start", F.col("start") - F.min("start").over(by_tokenization)
    )
    return relative_hits.withColumn("trace", F.array(*hash_halves))


def _matches(
    hits: DataFrame, item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the number of matched items and the longest match for each hit fingerprint (``trace``)."""

    def collect_distinct_elements(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def count_distinct_values(field: str) -> Column:
        return F.array_size(F.array_distinct(F.col("fillings")[field]))

    width = F.array_size("form")
    offset = F.col("start") - F.col("item_start")
    is_informative = (width - F.array_size("slots") >= matching.min_literals) | (
        F.col("slots") == F.col("item_slots")
    )
    n_consistent_pairs = F.least(
        count_distinct_values("item_slots"), count_distinct_values("slots")
    )
    has_changed_values = F.exists(
        "fillings", lambda pair: pair["slots"] != pair["item_slots"]
    )
    sort_key = F.struct(
        (-F.col("matched_tokens")).alias("lack"),
        has_changed_values.alias("reparameterised"),
        "item_id",
    )
    return (
        balanced_join(hits, item_windows, ["hash", "form"])
        .where(is_informative)
        .groupBy(
            "trace",
            "reading",
            "item",
            "item_id",
            "item_tokens",
            "item_length",
            offset.alias("place"),
        )
        .agg(
            F.array_size(collect_distinct_elements(F.col("covered"))).alias(
                "matched_tokens"
            ),
            collect_distinct_elements(F.arrays_zip("item_slots", "slots")).alias(
                "fillings"
            ),
        )
        .where(
            F.col("matched_tokens")
            >= F.least("item_tokens", F.lit(matching.min_tokens))
        )
        .where(
            n_consistent_pairs >= matching.min_consistency * F.array_size("fillings")
        )
        .groupBy("trace")
        .agg(F.count_distinct("item").alias("n_items"), F.min(sort_key).alias("best"))
        .withColumn("matched_tokens", -F.col("best.lack"))
        .select(
            "trace", "n_items", "best.item_id", "matched_tokens", "best.reparameterised"
        )
    )
