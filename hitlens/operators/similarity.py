"""How alike two cleaned requests are, and the views of that score that stay linear in the log.

score(i, j) sums, in this order, 0.75 for the same address, 0.3 for the same response size, 0.8 for
the same path and 0.15 for the same clock minute (minute of a twelve-hour UTC clock; a null clock
matches nothing). It takes one of 16 values between 0 and 2.

Views:

* ``similarity_levels``: cells per score of the request x basis matrix, from the sizes of groups that
  share keys and inclusion-exclusion; no pair is ever formed.
* ``repeated_request_groups``: requests identical on all four keys, one row per group.
* ``similar_request_groups``: requests that share enough keys, one row per group.
* ``similarity_pairs``: the pairs themselves, as disjoint equi self-joins (one per key, excluding
  pairs already produced by an earlier key), so no nested-loop join and no de-duplication. Its
  output grows with the square of the largest group, so it suits logs without dominant keys or a
  ``min_score`` that narrows the keys.
* ``landmark_vectors``: each request's scores against a bounded, explicitly chosen basis.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions import grammar
from hitlens.operators import reports

# Similarity keys and their weights, in the order the score adds them up.
KEYS = ["ip", "content_size", "endpoint", "clock_key"]
WEIGHTS = [0.75, 0.3, 0.8, 0.15]
SIMILARITY_COLUMNS = ["line_no"] + KEYS
# Requests of a group that one task compares with as many others.
TILE = 30_000


def mask_score(mask: int) -> float:
    """Score of a pair that agrees exactly on the keys in bit mask ``mask`` (bit i = KEYS[i])."""
    total = 0.0
    for i, w in enumerate(WEIGHTS):
        total += w if mask >> i & 1 else 0.0
    return total


def hundredths(score: Column) -> Column:
    """A score in integer hundredths, the form in which scores are compared."""
    return F.round(score * 100).cast("int")


def similarity_input(reqs: DataFrame, *others: str) -> DataFrame:
    """Cleaned requests with the four similarity keys: line_no, ip, content_size, endpoint, clock_key, and ``others``."""
    return reports.clean_requests(reqs).select(
        "line_no", "ip", "content_size", "endpoint", grammar.clock_key(F.col("ts")).alias("clock_key"), *others)


def pair_score(left: str, right: str, agreed: tuple[int, ...] = ()) -> Column:
    """score(left row, right row) for aliased rows, summed in key order; the rows are known to agree on the keys ``agreed``."""
    total = F.lit(0.0)
    for i, (key, w) in enumerate(zip(KEYS, WEIGHTS)):
        eq = F.col(f"{left}.{key}") == F.col(f"{right}.{key}")
        total = total + (F.lit(w) if i in agreed else F.when(eq, F.lit(w)).otherwise(F.lit(0.0)))
    return total


def _minimal_key_sets(min_hundredths: int) -> list[tuple[int, ...]]:
    reach = [c for n in range(1, 5) for c in itertools.combinations(range(4), n)
             if round(mask_score(sum(1 << i for i in c)) * 100) >= min_hundredths]
    return [c for c in reach if not any(set(o) < set(c) for o in reach)]


def _pairs_sharing(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """l and r: every pair of different requests that agree on ``keys``, with l's line_no below r's or in another tile.

    A group of more than TILE requests is dealt into tiles, and every two of its tiles meet in a join key of
    their own. So no task holds or compares a whole group, however common its values are.
    """
    rows = cleaned.dropna(subset=["line_no", *keys])
    large = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("_tiles")).where("_tiles > 1")
    placed = rows.join(F.broadcast(large), keys, "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
    placed = placed.withColumn("_tile", F.pmod(F.xxhash64("line_no"), F.col("_tiles")).cast("int"))
    left = placed.select(*SIMILARITY_COLUMNS, F.col("_tile").alias("_a"), F.explode(F.sequence("_tile", F.col("_tiles") - 1)).alias("_b"))
    right = placed.select(*SIMILARITY_COLUMNS, F.explode(F.sequence(F.lit(0), F.col("_tile"))).alias("_a"), F.col("_tile").alias("_b"))
    meet = (F.col("l._a") < F.col("l._b")) | (F.col("l.line_no") < F.col("r.line_no"))
    for key in [*keys, "_a", "_b"]:
        meet = meet & (F.col(f"l.{key}") == F.col(f"r.{key}"))
    return left.alias("l").join(right.alias("r"), meet)


def similarity_pairs(cleaned: DataFrame, min_score: float | None = None) -> DataFrame:
    """left_id < right_id, score for every pair of different cleaned requests scoring above zero
    (or at least ``min_score``, compared in hundredths).

    A pair can only reach the threshold by agreeing on one of the minimal key sets whose weights
    reach it; each set becomes one equi self-join, and a pair is produced only by the first set it
    agrees on, so the union is exact without de-duplication.
    """
    min_h = 1 if min_score is None else max(1, int(round(min_score * 100)))
    sets = _minimal_key_sets(min_h)
    parts = []
    for n, keyset in enumerate(sets):
        pairs = _pairs_sharing(cleaned.select(*SIMILARITY_COLUMNS), [KEYS[i] for i in keyset])
        for earlier in sets[:n]:
            same = F.lit(True)
            for i in set(earlier) - set(keyset):
                same = same & (F.col(f"l.{KEYS[i]}") == F.col(f"r.{KEYS[i]}"))
            pairs = pairs.where(~F.coalesce(same, F.lit(False)))
        parts.append(pairs.select(F.least("l.line_no", "r.line_no").alias("left_id"), F.greatest("l.line_no", "r.line_no").alias("right_id"),
                                  pair_score("l", "r", keyset).alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(hundredths(F.col("score")) >= min_h)


def similar_request_groups(cleaned: DataFrame, min_score: float) -> DataFrame:
    """The pairs of ``similarity_pairs`` in groups: one row per group of requests that share enough keys.

    shared names the keys, which are the fewest whose weights reach ``min_score``; ip, content_size, endpoint
    and clock_key hold their values, null for the others. requests counts a group's requests and pairs the
    pairs among them, each of at least ``score``. A pair is in every group whose keys it shares, so rows grow
    with the log, not with the square of its most common values. One pass gives all groups.
    """
    sets = _minimal_key_sets(max(1, int(round(min_score * 100))))
    grouped = cleaned.groupingSets([[F.col(KEYS[i]) for i in s] for s in sets], *KEYS).agg(
        F.grouping_id(*KEYS).alias("_gid"), F.count(F.lit(1)).alias("requests"), F.min("line_no").alias("first_line_no"))
    about = F.create_map(*[x for s in sets for x in (
        F.lit(sum(1 << (3 - i) for i in range(4) if i not in s)).cast("long"),
        F.struct(F.lit("+".join(KEYS[i] for i in s)).alias("shared"), F.lit(mask_score(sum(1 << i for i in s))).alias("score")))])
    matches = F.col("clock_key").isNotNull() | (F.col("_gid").bitwiseAND(1) == 1)  # a null clock matches nothing
    n = F.col("requests").cast("decimal(19,0)")
    return grouped.where((F.col("requests") > 1) & matches).withColumn("_a", F.element_at(about, F.col("_gid").cast("long"))).select(
        "_a.shared", *KEYS, "_a.score", "requests", F.floor(n * (n - 1) / 2).cast("decimal(38,0)").alias("pairs"), "first_line_no")


def repeated_request_groups(cleaned: DataFrame) -> DataFrame:
    """Groups of at least two cleaned requests equal on all four keys (non-null clock):
    ip, content_size, endpoint, clock_key, requests, first_line_no."""
    return (cleaned.where(F.col("clock_key").isNotNull()).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("requests"), F.min("line_no").alias("first_line_no"))
            .where(F.col("requests") >= 2))


# Each set of three keys, and two of them that its groups are formed from; together they have four of the six pairs of keys.
TRIPLES = {(0, 1, 2): (0, 2), (0, 1, 3): (0, 3), (0, 2, 3): (2, 3), (1, 2, 3): (1, 2)}


def agreeing_cells(points: DataFrame, keys: list[str], most: int = 4) -> DataFrame:
    """_u, _cells: for each set of up to ``most`` (2 or 4) keys, how many cells of the request x basis matrix agree on at least these.

    ``points`` has the four ``keys``, n (requests with these) and b (how many of them are in the basis); none has the
    keys of another. Bit i of _u stands for ``keys[i]``. Null clocks agree on nothing.
    """
    from_triples = TRIPLES if most > 2 else {}
    sets = [[keys[i] for i in c] for n in (1, 2) for c in itertools.combinations(range(4), n) if c not in from_triples.values()]
    grouped = points.groupingSets([[F.col(k) for k in s] for s in sets], *[F.col(k) for k in keys]).agg(
        F.grouping_id(*keys).alias("_gid"), F.sum("n").alias("_rows"), F.sum("b").alias("_columns"))
    matches = F.col(keys[3]).isNotNull() | (F.col("_gid").bitwiseAND(1) == 1)
    # grouping_id has bit (3 - i) set when keys[i] is *not* grouped.
    mask = sum(((15 - F.col("_gid")).bitwiseAND(1 << (3 - i)) != 0).cast("int") * F.lit(1 << i) for i in range(4))
    cells = grouped.where(matches).groupBy(mask.alias("_u")).agg(F.sum(F.col("_rows") * F.col("_columns")).alias("_cells"))
    for triple, pair in from_triples.items():
        cells = cells.unionByName(_cells_of_triple(points, keys, triple, pair))
    if most > 2:
        cells = cells.unionByName(points.where(F.col(keys[3]).isNotNull()).agg(F.sum(F.col("n") * F.col("b")).alias("_cells")).select(F.lit(15).alias("_u"), "_cells"))
    return cells.where("_cells IS NOT NULL")


def _cells_of_triple(points: DataFrame, keys: list[str], triple: tuple[int, ...], pair: tuple[int, ...]) -> DataFrame:
    """``agreeing_cells`` for three keys and for two of them, which share one shuffle: the pair's groups are made of the triple's."""
    inner, outer = [keys[i] for i in triple], [keys[i] for i in pair]
    rows = points.select(*inner, "n", "b")
    rows = rows.where(F.col(keys[3]).isNotNull()) if 3 in pair else rows
    threes = rows.repartition(*outer).groupBy(*inner).agg(F.sum("n").alias("_n"), F.sum("b").alias("_b"))
    twos = threes.groupBy(*outer).agg(F.sum("_n").alias("_n"), F.sum("_b").alias("_b"), F.sum(F.when(
        F.col(keys[3]).isNotNull() if 3 in triple else F.lit(True), F.col("_n") * F.col("_b"))).alias("_threes"))
    both = twos.agg(F.sum("_threes").alias("_three"), F.sum(F.col("_n") * F.col("_b")).alias("_two"))
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(sum(1 << i for i in c)).alias("_u"), F.col(name).alias("_cells")) for c, name in ((triple, "_three"), (pair, "_two"))])).alias("_x")).select("_x.*")


def similarity_levels(cleaned: DataFrame) -> DataFrame:
    """score, cells: how many cells of the request x basis matrix hold each score.

    Rows are all N cleaned requests, columns all but the first (by line_no), self cells included.
    """
    first = cleaned.agg(F.min("line_no")).first()[0]
    return point_levels(cleaned.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("line_no") != first, 1)).alias("b")), KEYS)


def point_levels(points: DataFrame, keys: list[str]) -> DataFrame:
    """``similarity_levels`` of requests that are counted already (see ``agreeing_cells``).

    Inclusion-exclusion over the 16 sets of keys turns cells that agree on at least a set into cells that
    agree on exactly that set, and each exact set has its own score.
    """
    spark = points.sparkSession
    everything = points.agg((F.sum("n") * F.sum("b")).alias("_cells")).select(F.lit(0).alias("_u"), "_cells")
    pairs = spark.createDataFrame(
        [(u, t, -1 if bin(u ^ t).count("1") % 2 else 1) for u in range(16) for t in range(16) if t & u == t],
        "_u int, _t int, _sign int")
    scores = spark.createDataFrame([(t, mask_score(t)) for t in range(16)], "_t int, score double")
    exact = (agreeing_cells(points, keys).unionByName(everything).join(F.broadcast(pairs), "_u").groupBy("_t")
             .agg(F.sum(F.col("_sign") * F.col("_cells")).alias("cells")))
    return exact.where(F.col("cells") > 0).join(F.broadcast(scores), "_t").select("score", F.col("cells").cast("bigint"))


def choose_landmarks(cleaned: DataFrame, count: int) -> DataFrame:
    """``count`` cleaned requests with pairwise different keys, spread over the whole log by a
    hash of line_no (deterministic), as a basis for landmark vectors."""
    firsts = cleaned.groupBy(*KEYS).agg(F.min("line_no").alias("line_no"))
    return (firsts.orderBy(F.xxhash64("line_no"), "line_no").limit(count)
            .select(*SIMILARITY_COLUMNS).orderBy("line_no"))


def _known_to(cleaned: DataFrame, basis: DataFrame) -> DataFrame:
    """line_no and the four keys, null for values that no request of the small ``basis`` has."""
    rows = basis.select(*KEYS).collect()
    return cleaned.select("line_no", *[
        F.when(F.col(k).isin([v for v in {r[k] for r in rows} if v is not None]), F.col(k)).alias(k) for k in KEYS])


def landmark_groups(cleaned: DataFrame, basis: DataFrame) -> DataFrame:
    """line_no, the four keys and n: requests with equal scores against every basis request, in groups of n.

    Values that no basis request has count as null, which matches nothing. So there are few groups, however
    long the log is. line_no is the first of a group.
    """
    return _known_to(cleaned, basis).groupBy(*KEYS).agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n"))


def with_group_features(cleaned: DataFrame, basis: DataFrame, groups: DataFrame) -> DataFrame:
    """line_no, features: each request with the features of its group (see ``landmark_groups``)."""
    same = F.lit(True)
    for k in KEYS:
        same = same & F.col(f"c.{k}").eqNullSafe(F.col(f"g.{k}"))
    return _known_to(cleaned, basis).alias("c").join(F.broadcast(groups.alias("g")), same).select("c.line_no", "g.features")


def landmark_vectors(cleaned: DataFrame, basis: DataFrame, *others: str) -> DataFrame:
    """row_id, features, ``others``: each cleaned request's scores against every basis request (line_no order).

    The basis, as small as the caller chose it, is collected once and inlined into the plan as a
    literal array, so the per-row work is one JVM-side ``transform``.
    """
    rows = basis.orderBy("line_no").collect()
    lit_basis = F.array(*[F.struct(*[F.lit(getattr(r, k)).alias(k) for k in KEYS]) for r in rows]) if rows else \
        F.array().cast("array<struct<ip:string,content_size:bigint,endpoint:string,clock_key:int>>")

    def score(b):
        total = F.lit(0.0)
        for key, w in zip(KEYS, WEIGHTS):
            total = total + F.when(F.col(key) == b[key], F.lit(w)).otherwise(F.lit(0.0))
        return total

    return cleaned.select(F.col("line_no").alias("row_id"), F.transform(lit_basis, score).alias("features"), *others)
