"""Exact trigram-similarity join of text values.

Similarity of two values is |A n B| / |A u B| over their trigram sets, and a
pair qualifies when ``den * shared >= num * union`` (0.8 is 4/5), decided in
integers.  Instead of scoring every pair, the join uses prefix filtering
(Chaudhuri et al., ICDE 2006; Bayardo et al., WWW 2007): trigrams are ordered by
global frequency, rarest first, and every value keeps only the first
``n - ceil(t n) + 1`` of its ``n`` trigrams.  Two sets with Jaccard at least ``t``
always share a trigram of their prefixes, so an equi-join on prefix trigrams
finds every qualifying pair and the exact verification removes the rest.  The
join runs on distinct values, never on records.

Values carry a group column ``c`` (for example the name column they come from),
so several columns are joined in one pass; values only pair within their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.functions.trigrams import trigram_set


def _grouped(values: DataFrame, col: str) -> DataFrame:
    group = F.col("c") if "c" in values.columns else F.lit("")
    return values.select(group.cast("string").alias("c"), F.col(col).alias("v"))


def token_sets(values: DataFrame, col: str = "v") -> DataFrame:
    """Distinct non-NULL values with their trigram sets (``c``, ``v``, ``t``, ``n``);
    values without any trigram are dropped, as they are similar to nothing."""
    return (
        _grouped(values, col)
        .where(F.col("v").isNotNull())
        .distinct()
        .select("c", "v", trigram_set(F.col("v")).alias("t"))
        .select("c", "v", "t", F.size("t").alias("n"))
        .where(F.col("n") > 0)
    )


def _prefix_tokens(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Each value once per trigram of its prefix (``tok``), with all its trigrams."""
    tokens = sets.select("c", "v", F.explode("t").alias("tok"))
    freq = tokens.groupBy("c", "tok").agg(F.count(F.lit(1)).alias("f"))
    prefix_len = F.col("n") - F.floor((F.col("n") * num + (den - 1)) / den) + 1
    return (
        tokens.join(freq, ["c", "tok"])
        .groupBy("c", "v")
        .agg(F.array_sort(F.collect_list(F.struct("f", "tok")))["tok"].alias("t"))
        .select("c", "v", "t", F.size("t").alias("n"))
        .select("c", "v", "t", "n", F.explode(F.slice("t", F.lit(1), prefix_len.cast("int"))).alias("tok"))
    )


def _verified(
    keyed: DataFrame, by: list[str], num: int, den: int, sources: DataFrame | None = None
) -> DataFrame:
    """Similar pairs among the values that share a key ``by``.

    Candidates are compared where they meet, so only the similar ones are shuffled; there
    can be very many candidates.  For the same reason the keys are dealt over all shuffle
    partitions, however few bytes they have.  Pairs have ``v1 < v2``; with ``sources``
    (``c``, ``v``), ``v1`` is one of these and ``v2`` any other value.
    """
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = keyed if sources is None else keyed.join(sources, ["c", "v"], "left_semi")
    a, b = (
        rows.select("c", *by, *[F.col(x).alias(f"{x}{i}") for x in ("v", "t", "n")]).repartition(parts, "c", *by)
        for i, rows in ((1, starts), (2, keyed))
    )
    return (
        a.join(b, ["c", *by])
        .where(F.col("v1") < F.col("v2") if sources is None else F.col("v1") != F.col("v2"))
        .where(F.least("n1", "n2") * den >= F.greatest("n1", "n2") * num)
        .select("c", "v1", "v2", F.size(F.array_intersect("t1", "t2")).alias("shared"), "n1", "n2")
        .select("c", "v1", "v2", "shared", (F.col("n1") + F.col("n2") - F.col("shared")).alias("union"))
        .where(F.col("shared") * den >= F.col("union") * num)
        .distinct()
    )


def _similar_sets(sets: DataFrame, num: int, den: int, sources: DataFrame | None = None) -> DataFrame:
    return _verified(_prefix_tokens(sets, num, den), ["tok"], num, den, sources)


def similar_values(values: DataFrame, col: str = "v", num: int = 4, den: int = 5) -> DataFrame:
    """Unordered pairs of different values ``v1 < v2`` (within group ``c``) whose
    similarity reaches ``num / den``, with ``shared`` and ``union`` trigram counts."""
    return _similar_sets(token_sets(values, col), num, den)


def _minhash_sets(
    sets: DataFrame, num: int, den: int, bands: int, rows: int, sources: DataFrame | None = None
) -> DataFrame:
    k = bands * rows
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_min(F.transform(F.col("t"), lambda tok: F.xxhash64(tok, i))),
    )
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket")),
    )
    keyed = sets.select("c", "v", "t", "n", signature.alias("sig")).select("c", "v", "t", "n", F.inline(band_keys))
    return _verified(keyed, ["band", "bucket"], num, den, sources)


def minhash_similar_values(
    values: DataFrame, col: str = "v", num: int = 4, den: int = 5, bands: int = 20, rows: int = 4
) -> DataFrame:
    """Like ``similar_values`` but with MinHash locality-sensitive hashing for the
    candidates (Broder 1997; Indyk and Motwani 1998): ``bands * rows`` min-hashes
    per value, and two values are candidates when all ``rows`` hashes of some band
    agree.  A pair with Jaccard ``j`` is found with probability
    ``1 - (1 - j^rows)^bands`` (over 0.9999 at 0.8 with the defaults) and every
    candidate is verified exactly, so no returned pair is below the threshold.
    Identical trigram sets always share every band.
    """
    return _minhash_sets(token_sets(values, col), num, den, bands, rows)


def similar_value_links(
    values: DataFrame,
    col: str = "v",
    num: int = 4,
    den: int = 5,
    method: str = "exact",
    sources: DataFrame | None = None,
) -> DataFrame:
    """Ordered links ``x -> y`` between similar values of one group ``c``, in both
    directions, plus ``x -> x`` for every value with trigrams (similarity 1).
    Columns: ``c``, ``x``, ``y``, ``shared``, ``union``.  ``method`` is ``exact``
    (prefix filtering) or ``minhash`` (approximate recall, exact precision).

    ``sources``, some of the values in the same form, keeps the links that start at one of
    them; the other values aren't compared with each other then.
    """
    sets = token_sets(values, col)
    starts = None if sources is None else _grouped(sources, col).distinct()
    if method == "exact":
        pairs = _similar_sets(sets, num, den, starts)
    elif method == "minhash":
        pairs = _minhash_sets(sets, num, den, 20, 4, starts)
    else:
        raise ValueError(f"unknown similarity method {method!r}")
    links = pairs.select("c", F.col("v1").alias("x"), F.col("v2").alias("y"), "shared", "union")
    if sources is None:
        backward = pairs.select("c", F.col("v2").alias("x"), F.col("v1").alias("y"), "shared", "union")
        links = links.unionByName(backward)
    else:
        sets = token_sets(sources, col)
    itself = sets.select(
        "c", F.col("v").alias("x"), F.col("v").alias("y"), F.col("n").alias("shared"), F.col("n").alias("union")
    )
    return links.unionByName(itself)


def similarity(shared: str = "shared", union: str = "union"):
    """shared / union as a double, 0 when the union is empty."""
    return F.when(F.col(union) > 0, F.col(shared) / F.col(union)).otherwise(F.lit(0.0))
