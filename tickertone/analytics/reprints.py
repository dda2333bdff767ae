"""Near-duplicate detection for reprints with lightly reworded headlines.

Two titles are similar if the Jaccard similarity of their word sets is at least 0.8. The similarity join is
exact but prunes most comparisons:

1. Deduplicate rows by ticker, UTC day and title into a *headline*, so exact duplicates add no comparisons.
2. Sort words by ascending frequency. Similar titles must share three words in their prefixes (prefix
   filtering; Xiao et al., WWW 2008), so only headlines that share such a signature are compared.
3. Keep as candidates only the pairs whose 64-bit fingerprints have a small Hamming distance (the bitmap
   filter of Sandes et al., 2020).
4. Where many headlines share a signature, compare each with the earliest first. This resolves a whole
   group of near-duplicates with one comparison per member.
5. Compare the remaining unmatched headlines with all candidates in their blocks (the ``meeting`` column).
   Skewed blocks are split by extending the signature one word at a time, for as long as that saves
   comparisons. Blocks that remain skewed are salted across tasks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_union,
    bit_count,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickertone.functions import times
from tickertone.functions.text import normalize_title, words
from tickertone.operators.columns import union_batches
from tickertone.operators.dating import with_published_time
from tickertone.operators.scaling import (
    broadcast_if_small,
    lookup_join,
    number_rows,
    salted_join,
    shuffled,
)
from tickertone.scratch import materialize, materialize_with_metrics, stage

# Words outside the N most frequent are treated as equally rare. The order affects performance, not results.
_MAX_RANKED_WORDS = 500_000
# Titles up to this length use three-word signatures. Longer ones would produce too many triples and use
# single-word signatures, which every title long enough to match them must also emit.
_MAX_WORDS_FOR_TRIPLES = 30
_MIN_WORDS_FOR_SINGLES = 25
_LARGE_GROUP_THRESHOLD = 4
# A block is skewed if it has more than this many candidate pairs per headline.
_PAIRS_PER_HEADLINE = 3
_PAIRS_PER_TASK = 1_000_000

_HEADLINE_KEY = ["ticker", "day", "title"]


def _encode_distinct_headlines(rows: DataFrame) -> DataFrame:
    """Deduplicate by ticker, day and title, using the first row number (``turn``) as the headline ID.

    ``codes`` holds the encoded words, rarest first. Each word flips one bit of the ``fingerprint``.
    """
    headlines = materialize(
        rows.groupBy(*_HEADLINE_KEY).agg(
            F.min("turn").alias("headline"),
            F.min("published_time").alias("first_time"),
            min_by("ingest_seq", "turn").alias("first_seq"),
            F.max("turn").alias("last_turn"),
            F.max("published_time").alias("last_time"),
            max_by("ingest_seq", "turn").alias("last_seq"),
        )
    )
    tokens = headlines.select(
        "headline", explode(array_distinct(words("title"))).alias("word")
    )
    tokens = tokens.withColumn("word", xxhash64("word"))
    top_words = (
        tokens.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(_MAX_RANKED_WORDS)
    )
    # The high bits of a code hold the word's frequency bucket; the low bits come from its hash.
    frequency_bucket = zeroifnull(floor(log2("count") * 4))
    code = shiftleft(frequency_bucket, 55) + shiftrightunsigned("word", 9)
    encoded = (
        tokens.join(broadcast(top_words), "word", "left")
        .groupBy("headline")
        .agg(
            sort_array(collect_list(code)).alias("codes"),
            bit_xor(expr("shiftleft(1L, int(word & 63))")).alias("fingerprint"),
        )
    )
    return stage(headlines.join(encoded, "headline"))


def _build_signatures(headlines: DataFrame) -> DataFrame:
    """Generate prefix-filter signatures from each headline's rarest words.

    The prefix length is the maximum number of unshared words plus the signature length. Up to 1/5 of the
    words can be unshared in the longer title of a similar pair, but only 1/9 in the shorter. Signatures
    within the stricter bound are ``tight``; at least one side of a pair must be tight.
    """
    size = F.size("codes")
    max_skips = floor(size / 5).cast("int")
    all_triples = sorted(
        map(list, combinations(range(_MAX_WORDS_FOR_TRIPLES // 5 + 3), 3)), key=max
    )
    triple_count = when(
        size <= _MAX_WORDS_FOR_TRIPLES,
        (max_skips + 1) * (max_skips + 2) * (max_skips + 3) / 6,
    ).otherwise(0)
    triples = F.slice(
        from_json(lit(str(all_triples)), "array<array<int>>"),
        1,
        triple_count.cast("int"),
    )
    singles = transform(sequence(lit(0), max_skips), lambda position: array(position))
    position_sets = when(
        size >= _MIN_WORDS_FOR_SINGLES, concat(triples, singles)
    ).otherwise(triples)

    skipped = array_max("places") + 1 - F.size("places")
    return headlines.withColumn("places", explode(position_sets)).select(
        xxhash64(
            "ticker", *[get("codes", get("places", index)) for index in range(3)]
        ).alias("signature"),
        (skipped * 9 <= size).alias("tight"),
        skipped.alias("skipped"),
        F.size("places").alias("taken"),
        size.alias("size"),
        *["day", "headline", "fingerprint", "first_time", "last_time", "last_turn"],
    )


def _passes_similarity_prefilter() -> Column:
    """Check whether the Hamming distance between two fingerprints is small enough for a match.

    Similar titles differ in at most 1/9 of their combined words, and each such word flips at most one bit.
    """
    hamming_distance = bit_count(
        col("fingerprint").bitwiseXOR(col("partner_fingerprint"))
    )
    return hamming_distance * 9 <= col("size") + col("partner_size")


def _pair_with_earliest_headlines(signatures: DataFrame) -> DataFrame:
    """Pair each headline in a large (signature, day, size) group with the group's earliest headline."""
    tight_signatures = signatures.filter("tight")
    group_keys = ["signature", "day", "size"]
    groups = tight_signatures.groupBy(*group_keys).agg(
        count("*").alias("members"),
        F.min("headline").alias("partner"),
        min_by("fingerprint", "headline").alias("partner_fingerprint"),
    )
    pairs = tight_signatures.join(
        broadcast_if_small(groups.filter(col("members") >= _LARGE_GROUP_THRESHOLD)),
        group_keys,
    )
    return pairs.withColumn("partner_size", col("size")).filter(
        _passes_similarity_prefilter()
    )


def _assign_blocks(probe_signatures: DataFrame, signatures: DataFrame) -> DataFrame:
    """Assign a blocking key (``meeting``) to probe and index entries, based on signature and day.

    Probes are flagged by ``seeks`` and assigned to the blocks of both their own day and the previous day.
    """
    days = explode(array("day", date_sub("day", 1)))
    probes = probe_signatures.withColumn("day", days).withColumn("seeks", lit(True))
    entries = probes.unionByName(signatures.withColumn("seeks", lit(False)))
    return entries.withColumn("meeting", xxhash64("signature", "day")).drop(
        "signature", "day"
    )


def _split_blocks_by_next_word(entries: DataFrame, headlines: DataFrame) -> DataFrame:
    """Extend each entry's blocking key with every possible next shared word, or an end-of-title sentinel."""
    size = col("size")
    skipped = col("skipped")
    signature_length = col("taken")
    encoded = entries.join(shuffled(headlines.select("headline", "codes")), "headline")
    max_skips = greatest(skipped, least(size / 5, size - signature_length).cast("int"))
    exploded = encoded.withColumn("skipped", explode(sequence(skipped, max_skips)))
    updates = {
        "meeting": xxhash64(
            "meeting", coalesce(get("codes", signature_length + skipped), lit(-1))
        ),
        "taken": signature_length + 1,
        "tight": skipped * 9 <= size,
    }
    return exploded.withColumns(updates).drop("codes")


def _compute_block_sizes(entries: DataFrame, *kept: str) -> DataFrame:
    """Count the ``members`` and candidate ``pairs`` in each block."""
    probe, tight = col("seeks"), col("tight")
    pairs = count_if(probe & tight) * count_if(~probe) + count_if(
        probe & ~tight
    ) * count_if(~probe & tight)
    return entries.groupBy("meeting", *kept).agg(
        count("*").alias("members"), pairs.alias("pairs")
    )


def _split_skewed_blocks(entries: DataFrame, headlines: DataFrame) -> DataFrame:
    """Split skewed blocks while that saves comparisons, and assign the rest a salt bucket count (``slices``).

    Similar titles still share a block after a split. Splitting does not help blocks whose titles share
    nearly all their words.
    """
    finalized, columns = [], entries.columns
    while True:
        skewed = _compute_block_sizes(entries).filter(
            col("pairs") > _PAIRS_PER_HEADLINE * col("members")
        )
        skewed, metrics = materialize_with_metrics(
            skewed.select("meeting", col("pairs").alias("before")), count=count("*")
        )
        if not metrics["count"]:
            return union_batches(*finalized, entries.withColumn("slices", lit(1)))
        flagged = lookup_join(entries, skewed, ["meeting"], "headline", "left")
        parents = flagged.filter(col("before").isNotNull()).withColumn(
            "parent", col("meeting")
        )
        children = materialize(_split_blocks_by_next_word(parents, headlines))
        sizes_by_parent = _compute_block_sizes(children, "parent", "before").groupBy(
            "parent", "before"
        )
        decisions = materialize(
            sizes_by_parent.agg((F.sum("pairs") < col("before") * 0.75).alias("split"))
        )
        salt_buckets = ceil(col("before") / _PAIRS_PER_TASK).alias("slices")
        plan = decisions.select(col("parent").alias("meeting"), "split", salt_buckets)
        with_plan = lookup_join(entries, plan, ["meeting"], "headline", "left").fillna(
            {"split": False, "slices": 1}
        )
        finalized.append(with_plan.filter(~col("split")).drop("split"))
        entries = lookup_join(
            children, decisions.filter("split"), ["parent"], "headline", "left_semi"
        ).select(*columns)


def _pairs_in_meetings(entries: DataFrame) -> DataFrame:
    """Join probe entries to index entries within each block, requiring at least one side to be ``tight``."""
    probes = entries.filter("seeks").withColumns(
        {"among_tight": ~col("tight"), "slice": pmod("headline", "slices")}
    )
    index_entries = entries.filter(~col("seeks")).select(
        "meeting",
        explode(array_distinct(array(lit(False), "tight"))).alias("among_tight"),
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        col("headline").alias("partner"),
        *[
            col(name).alias(f"partner_{name}")
            for name in ("size", "fingerprint", "last_time")
        ],
    )
    return probes.join(index_entries, ["meeting", "among_tight", "slice"])


def _generate_candidate_pairs(
    probe_signatures: DataFrame, signatures: DataFrame, headlines: DataFrame
) -> DataFrame:
    """Pair probe headlines with those that share a signature and may have a row in the preceding 24 hours."""
    has_earlier_row = col("partner") < col("last_turn")
    within_lookback = col("partner_last_time") >= col("first_time") - times.days(1)
    pairs = _pairs_in_meetings(
        _split_skewed_blocks(_assign_blocks(probe_signatures, signatures), headlines)
    )
    return pairs.filter(
        _passes_similarity_prefilter() & has_earlier_row & within_lookback
    )


def _verify_candidate_pairs(candidates: DataFrame, headlines: DataFrame) -> DataFrame:
    """Keep candidates with similar but non-identical titles, and attach the matching partner row.

    Uses the partner's first row for a same-day match and its last row for a previous-day match, since
    those fall within the most lookback windows.
    """
    distinct_pairs = materialize(
        candidates.select("headline", "partner")
        .filter("headline <> partner")
        .distinct()
    )
    partner_fields = struct("day", "title", "first_seq", "last_time", "last_seq").alias(
        "other"
    )
    partners = headlines.select(col("headline").alias("partner"), partner_fields)
    pairs = salted_join(
        distinct_pairs, partners, ["partner"], "headline", "inner"
    ).join(headlines, "headline")

    tokens = words("title")
    other_tokens = words("other.title")
    shared_count = F.size(array_intersect(tokens, other_tokens))
    union_count = F.size(array_union(tokens, other_tokens))
    similar_pairs = pairs.filter(
        (col("title") != col("other.title")) & (shared_count * 5 >= union_count * 4)
    )

    def build_match_struct(order_col: str, seq_col: str) -> Column:
        row = struct(col(seq_col).alias("earlier_seq"), "similarity")
        return struct(col(order_col).alias("reach"), row.alias("row"))

    same_day = col("day") == col("other.day")
    return similar_pairs.withColumn("similarity", shared_count / union_count).select(
        "headline",
        *_HEADLINE_KEY,
        when(same_day, build_match_struct("partner", "other.first_seq")).alias("today"),
        when(~same_day, build_match_struct("other.last_time", "other.last_seq")).alias(
            "yesterday"
        ),
    )


def reworded_reprints(news: DataFrame) -> DataFrame:
    """Return rows whose title is similar, but not identical, to one for the same ticker in the prior 24 hours."""
    time = col("published_time")
    dated = with_published_time(news).select(
        "ingest_seq", "ticker", normalize_title("title").alias("title"), time
    )
    rows = (
        number_rows(dated, [time, "ingest_seq"], "turn")
        .dropna()
        .withColumn("day", time.cast("date"))
    )
    headlines = _encode_distinct_headlines(rows)
    signatures = _build_signatures(headlines)

    initial_matches = materialize(
        _verify_candidate_pairs(_pair_with_earliest_headlines(signatures), headlines)
    )
    probes = _build_signatures(
        headlines.join(initial_matches.select("headline"), "headline", "left_anti")
    )
    matches = initial_matches.union(
        _verify_candidate_pairs(
            _generate_candidate_pairs(probes, signatures, headlines), headlines
        )
    )
    originals = matches.groupBy(*_HEADLINE_KEY).agg(
        F.min("today").alias("today"), F.max("yesterday").alias("yesterday")
    )

    original = coalesce(
        when(col("today.reach") < col("turn"), col("today.row")),
        when(col("yesterday.reach") >= time - times.days(1), col("yesterday.row")),
    )
    reprints = salted_join(
        rows, originals, _HEADLINE_KEY, "ingest_seq", "inner"
    ).withColumn("source", original)
    return reprints.dropna(subset="source").select(
        "ingest_seq", "ticker", "source.earlier_seq", "source.similarity"
    )
