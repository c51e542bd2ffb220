"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Texts are tokenized, and numbers, units and names become typed placeholders (template slots). A name
is any word containing a capital letter. Token windows (n-grams) are hash-joined to the benchmark's
on two keys: the template, and the lower-cased tokens for case-insensitive matching. The matched
windows are then used to map each of the item's slots to its value in the document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quilate.core.skew import size_aware_join, salted_join
from quilate.llm.diagonals import with_alignments
from quilate.llm.sieve import prefilter_by_bitmap
from quilate.llm.steps import store, store_with_total
from quilate.llm.tables import row_key, join_results
from quilate.llm.text import null_to_empty, window_starts

# Scripts written without spaces between words. Each letter plus its combining marks is one token.
_UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"  # Thai, Lao, Myanmar, Khmer
    r"\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}\x{AA60}-\x{AADF}"  # Tai scripts
    r"\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}\x{A000}-\x{A4CF}"  # Balinese, Javanese, Yi
    r"\x{3005}-\x{312F}\x{31A0}-\x{31FF}\x{FF66}-\x{FF9F}\x{1AFF0}-\x{1B16F}"  # Kana, Bopomofo
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"  # Han
)
# Listing a-z first lets most letters skip the remaining character class checks.
_SPACED_LETTER = r"[a-z[\p{L}\p{M}&&[^" + _UNSPACED_SCRIPTS + "]]]"
_TOKEN = _SPACED_LETTER + r"++|[\p{L}\p{M}]\p{M}*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()
# Units of length, mass, volume, time, money and proportion: symbols, then nouns that take an "s".
_UNIT_SYMBOLS = """
    mm cm m km ft foot feet inch inches mph kph mg g kg lb lbs oz ml l ms sec min hr hrs
    $ € £ ¥ usd eur gbp yen % percent °
""".split()
_UNIT_NOUNS = """
    millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram kilo ounce pound
    ton milliliter liter litre cup pint gallon second minute hour day week month year dollar cent
    euro peso degree
""".split()
_UNITS = [*_UNIT_SYMBOLS, *_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS)]

# A token is encoded as a hash of its lower-cased text, with its kind in the two lowest bits.
_WORD, _NUMBER, _UNIT, _NAME = range(4)
_KIND_BITS = 2
_MATCH_KEYS = ["row_key", "item", "item_tokens", "alignment"]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a match of ``window``-token windows as a leak.

    A match is verbatim if identical windows cover ``min_words`` tokens or ``min_coverage`` of the
    item. It is re-parameterised if its slots reach ``min_consistency``, and either it has
    ``min_words`` unchanged tokens or its template covers ``min_coverage`` of the item. Up to
    ``max_drift`` tokens may be inserted or deleted at any one position.

    Any list of numbers or names matches any other, so a re-parameterised match also needs
    ``min_fixed`` fixed words. Unchanged names and units in excess of changed ones count as fixed.
    """

    window: int = 5
    min_words: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.9
    max_drift: int = 3
    min_fixed: int = 3

    def is_enough(self, word_count: Column, coverage: Column) -> Column:
        """Return whether the word count or the item coverage meets the leak threshold."""
        return (word_count >= self.min_words) | (coverage >= self.min_coverage)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    stock_from: int = 8,
) -> DataFrame:
    """Return one row per occurrence of an ``(item_id, text)`` item in a ``(doc_id, text)`` row.

    The columns are ``row_key``, ``item_id``, ``first_token`` and ``last_token`` in the document,
    ``coverage`` of the item, ``n_changed`` slots, ``consistency`` and ``kind``. Slots are fully
    consistent if each item value has one replacement and no two names share a replacement.
    Numbers and units can be equal by chance, so their replacements may vary by position if the
    template covers ``min_coverage`` of the item.

    Texts are not truncated. An item shorter than a window forms a single window and must match in
    full. Null texts and texts without tokens never match. Items with identical tokens are reported
    under their smallest id, and duplicate rows count once. A window that occurs at least
    ``stock_from`` times in the benchmark is treated as a hot key; this affects only the query plan.
    """
    tokens = _tokenize("text").alias("tokens")
    items = benchmark.groupBy(tokens).agg(F.min("item_id").alias("item_id"))
    width = least(greatest(size("tokens"), lit(1)), lit(rule.window))
    window_tokens = F.slice("tokens", col("start") + 1, col("width"))
    index = _build_windows(items, width, rule).select(
        "key",
        struct("item_id", xxhash64("tokens").alias("tokens_hash")).alias("item"),
        size("tokens").alias("item_tokens"),
        col("start").alias("item_start"),
        window_tokens.alias("expected"),
    )
    index = store(index, "benchmark")
    widths = [row[0] for row in index.select(size("expected")).distinct().collect()]
    exploded_width = explode(lit(widths).cast("array<int>"))
    windows = _build_windows(docs.select(row_key(), tokens), exploded_width, rule)
    candidates = prefilter_by_bitmap(windows, index, "key").select(
        "key",
        "row_key",
        "start",
        "verbatim",
        window_tokens.alias("found"),
    )
    hits = _match_windows(
        store(candidates.distinct(), "windows"), index, rule, stock_from
    )
    hits = hits.withColumn("diagonal", col("start") - col("item_start"))
    return _classify_matches(
        _align_tokens(with_alignments(hits, ["row_key", "item"], rule.max_drift)), rule
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, kind)`` for every row.

    The last three describe the item with the highest coverage, with ties broken by smallest id.
    Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are
    ignored.
    """
    joined = join_results(
        docs.select("doc_id", "text"), _summarize_leaks(docs, benchmark, rule)
    )
    return joined.selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "best.kind",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, preserving all columns."""
    joined = join_results(docs, _summarize_leaks(docs, benchmark, rule))
    return joined.filter("n_items IS NULL").select("doc.*")


def _summarize_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    ranked_match = struct(
        (-col("coverage")).alias("order"), "item_id", "coverage", "kind"
    )
    leaks = find_leaks(docs, benchmark, rule).groupBy("row_key")
    item_count = size(collect_set(struct("item_id"))).cast("long")
    return store(
        leaks.agg(item_count.alias("n_items"), F.min(ranked_match).alias("best")),
        "leaks",
    )


def _tokenize(text: str) -> Column:
    def encode_token(raw: Column, lowered: Column) -> Column:
        kind = (
            when(F.ascii(raw).between(ord("0"), ord("9")), _NUMBER)
            .when(lowered.isin(_NUMBER_WORDS), _NUMBER)
            .when(lowered.isin(_UNITS), _UNIT)
            .when(raw != lowered, _NAME)
            .otherwise(_WORD)
        )
        return shiftleft(xxhash64(lowered), _KIND_BITS).bitwiseOR(kind)

    def encode_tokens(raw_tokens: Column) -> Column:
        return zip_with(raw_tokens, transform(raw_tokens, lower), encode_token)

    # Wrap the tokens in a one-element array so the regex runs once, though they are used twice.
    raw_tokens = regexp_extract_all(null_to_empty(text), lit(_TOKEN), 0)
    return transform(array(raw_tokens), encode_tokens)[0]


def _token_kind(token: Column) -> Column:
    return token.bitwiseAND((1 << _KIND_BITS) - 1)


def _token_value(token: Column) -> Column:
    return shiftright(token, _KIND_BITS)


def _build_windows(texts: DataFrame, width: Column, rule: LeakRule) -> DataFrame:
    """Return a verbatim row for each window, plus a template row if the window has slots."""
    # Positions beyond the width are null, which xxhash64 skips.
    window = [
        when(col("width") > offset, get("tokens", col("start") + offset))
        for offset in range(rule.window)
    ]
    has_slots = greatest(lit(_WORD), *map(_token_kind, window)) != _WORD
    template_key = xxhash64(
        *(when(_token_kind(t) == _WORD, t).otherwise(_token_kind(t)) for t in window)
    )
    verbatim_key = xxhash64(*map(_token_value, window))
    # A short item can be re-parameterised only if it is long enough for the fixed words and a slot.
    is_wide_enough = (col("width") == rule.window) | (col("width") > rule.min_fixed)
    verbatim_flags = when(has_slots & is_wide_enough, lit([True, False]))
    return (
        texts.withColumn("width", width)
        .withColumn("start", explode(window_starts("tokens", col("width"))))
        .withColumn("verbatim", explode(verbatim_flags.otherwise(lit([True]))))
        .withColumn("key", when(col("verbatim"), verbatim_key).otherwise(template_key))
    )


def _match_windows(
    windows: DataFrame, index: DataFrame, rule: LeakRule, stock_from: int
) -> DataFrame:
    """Return all matching windows for the document-item pairs that could be leaks.

    A hot key like "which of the following is" would join every document containing it to every
    item containing it, so it is looked up only for pairs that already match on another window.
    """
    key_counts = index.groupBy("key").agg(count("*").alias("uses"))
    hot_keys, hot_count = store_with_total(
        key_counts.filter(col("uses") >= stock_from), lit(1), "phrases"
    )
    if not hot_count:
        return salted_join(windows, index, ["key"], "inner", spread_by=["row_key"])
    with_counts = size_aware_join(index, hot_keys, ["key"], "left", spread_by=["item"])
    flagged = store(_flag_deferred_windows(with_counts, rule), "benchmark")
    selective, deferred = (
        flagged.filter(c).drop("deferred") for c in ("NOT deferred", "deferred")
    )
    hits = store(
        salted_join(windows, selective, ["key"], "inner", spread_by=["row_key"]), "hits"
    )
    candidate_pairs = hits.select("row_key", "item").distinct()
    lookups = salted_join(
        candidate_pairs, deferred, ["item"], "inner", spread_by=["row_key"]
    )
    return hits.unionByName(lookups.join(windows.hint("merge"), ["row_key", "key"]))


def _flag_deferred_windows(index: DataFrame, rule: LeakRule) -> DataFrame:
    """Defer each item's most frequent hot keys while together they stay below the leak threshold."""
    by_frequency = Window.partitionBy("item").orderBy(
        desc_nulls_last("uses"), "item_start", "key"
    )
    positions = sequence("item_start", col("item_start") + size("expected") - 1)
    # At most two windows start at each position, so the top 2 * min_words reach the threshold.
    top_positions = when(col("rank") <= 2 * rule.min_words, positions)
    n_covered = size(
        array_distinct(flatten(collect_list(top_positions).over(by_frequency)))
    )
    below_threshold = ~rule.is_enough(n_covered, n_covered / col("item_tokens"))
    return (
        index.withColumn("rank", row_number().over(by_frequency))
        .withColumn("deferred", col("uses").isNotNull() & below_threshold)
        .drop("uses", "rank")
    )


def _align_tokens(hits: DataFrame) -> DataFrame:
    """Align each covered item token with a document token.

    An identical token from a verbatim or mostly plain-word window takes priority. Other windows can
    match a list of numbers or names at several offsets, so the remaining tokens use the diagonal
    with the most hits.
    """
    same_diagonal = (
        Window.partitionBy("row_key", "item").orderBy("diagonal").rangeBetween(0, 0)
    )
    word_count = size(F.filter("expected", lambda token: _token_kind(token) == _WORD))
    hits = hits.select(
        "*",
        (col("verbatim") | (2 * word_count > size("expected"))).alias("anchored"),
        count("*").over(same_diagonal).alias("votes"),
    )
    pairs = hits.selectExpr("*", "posexplode(expected) AS (offset, token)")
    value = _token_value(get("found", "offset"))
    position = col("start") + col("offset")
    changed = value != _token_value(col("token"))
    candidate = struct(
        (changed | ~col("anchored")).alias("unsure"),
        (-col("votes")).alias("order"),
        position.alias("position"),
        changed.alias("changed"),
        value.alias("value"),
    )
    return (
        pairs.groupBy(*_MATCH_KEYS, "token", col("item_start") + col("offset"))
        .agg(
            F.min(candidate).alias("partner"),
            bool_or("verbatim").alias("verbatim"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
        )
        .select(
            *_MATCH_KEYS,
            "token",
            "verbatim",
            "first",
            "last",
            "partner.changed",
            "partner.value",
        )
    )


def _classify_matches(pairs: DataFrame, rule: LeakRule) -> DataFrame:
    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return size(collect_set(when(condition, struct(*columns))))

    def cap_at_span(token_count: Column) -> Column:
        """Cap a count at the document span's length, as a span can match a periodic item repeatedly."""
        return least(token_count, F.max("last") - F.min("first") + 1)

    is_slot = _token_kind(col("token")) != _WORD
    is_name = _token_kind(col("token")) == _NAME
    bindings = count_distinct_if(is_slot, "token", "value")
    coverage = cap_at_span(count("*")) / col("item_tokens")
    slot_conflicts = bindings - count_distinct_if(is_slot, "token")
    name_conflicts = count_distinct_if(is_name, "token", "value") - count_distinct_if(
        is_name, "token"
    )
    conflicts = when(coverage >= rule.min_coverage, name_conflicts).otherwise(
        slot_conflicts
    )
    merged_names = count_distinct_if(is_name, "token", "value") - count_distinct_if(
        is_name, "value"
    )
    is_name_or_unit = _token_kind(col("token")).isin(_NAME, _UNIT)
    n_retained, n_replaced = (
        count_if(is_name_or_unit & c) for c in (~col("changed"), col("changed"))
    )
    matches = pairs.groupBy(*_MATCH_KEYS).agg(
        F.min("first").alias("first_token"),
        F.max("last").alias("last_token"),
        coverage.alias("coverage"),
        count_if("changed").alias("n_changed"),
        (count_if(~is_slot) + greatest(n_retained - n_replaced, lit(0))).alias(
            "n_fixed"
        ),
        cap_at_span(count_if(~col("changed"))).alias("n_unchanged"),
        cap_at_span(count_if("verbatim")).alias("n_verbatim"),
        (1 - (conflicts + merged_names) / greatest(bindings, lit(1))).alias(
            "consistency"
        ),
    )
    is_verbatim = rule.is_enough(
        col("n_verbatim"), col("n_verbatim") / col("item_tokens")
    )
    is_consistent = col("consistency") >= rule.min_consistency
    same_template = rule.is_enough(col("n_unchanged"), col("coverage"))
    has_min_fixed = col("n_fixed") >= rule.min_fixed
    is_reparameterised = (
        same_template & has_min_fixed & is_consistent & (col("n_changed") > 0)
    )
    return matches.filter(is_verbatim | is_reparameterised).select(
        "row_key",
        "item.item_id",
        "first_token",
        "last_token",
        "coverage",
        "n_changed",
        "consistency",
        when(is_reparameterised, "reparameterised").otherwise("verbatim").alias("kind"),
    )
