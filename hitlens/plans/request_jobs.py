"""Request clustering jobs: k-means and bisecting k-means of cleaned requests by similarity.

All of them build a ``SimilaritySpace`` from the cleaned requests of the readable log files and
run the matrix-free Lloyd iterations of ``request_kmeans``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.operators import similarity as S
from hitlens.plans import request_kmeans as RK
from hitlens.plans.log_jobs import parsed_requests
from hitlens.plans.request_models import RequestModel, cluster_profiles
from hitlens.session import Scratch, work_dir
from hitlens.sources import sinks, tables

COST_BY_K = list(range(2, 11))

SUMMARY_SCHEMA = "cluster_no int, members bigint, last_coordinate double, cost double"
MEMBERS_SCHEMA = "line_no bigint, cluster_no int, distance double"
CENTROIDS_SCHEMA = "cluster_no int, basis_line_no bigint, value double"


def cleaned_similarity_input(spark: SparkSession, base: str) -> DataFrame:
    return S.similarity_input(parsed_requests(spark, base))


class RequestClustering:
    """A fitted request clustering with its report views.

    ``assigned`` has the points of ``space`` with their slot a_0; ``centers`` are the means of the ``sizes`` requests of each slot.
    """

    def __init__(self, space: RK.SimilaritySpace, assigned: DataFrame, centers: RK.Centers, sizes: list[int]):
        self.space, self.assigned, self.centers, self.sizes = space, assigned, centers, sizes
        self.numbers = space.scratch.keep(RK.cluster_numbers(assigned))
        rows = self.numbers.select("slot", "cluster_no").orderBy("cluster_no").collect()  # at most k
        self.occupied = [(r.slot, r.cluster_no) for r in rows]

    def _number(self) -> Column:
        return F.coalesce(*[F.when(F.col("a_0") == s, F.lit(no)) for s, no in self.occupied])

    def members(self) -> DataFrame:
        found = self.space.distances(self.assigned, self.centers, [("a_0", "distance")])
        return self.space.requests.join(found.select("id", self._number().alias("cluster_no"), F.greatest("distance", F.lit(0.0)).alias("distance")), "id").select(
            "line_no", "cluster_no", "distance")

    def _coordinates(self, only: Column | None = None) -> DataFrame:
        """id, cluster_no, value: the centers' coordinates at the points ``only`` holds for."""
        coords = self.space.coordinates(self.centers, [s for s, _ in self.occupied], only)
        return coords.select("id", F.explode(F.array(*[
            F.struct(F.lit(no).alias("cluster_no"), F.col(f"c_{s}").alias("value")) for s, no in self.occupied])).alias("x")).select("id", "x.*")

    def summary(self) -> DataFrame:
        """cluster_no, members, last_coordinate, cost (of all clusters together)."""
        last = self._coordinates(F.col("last") == self.space.last_id).select("cluster_no", F.col("value").alias("last_coordinate"))
        return self.numbers.join(F.broadcast(last), "cluster_no").select(  # at most k rows
            "cluster_no", "members", "last_coordinate", F.lit(self.space.cost(self.sizes, self.centers.norms)).alias("cost"))

    def centroids(self) -> DataFrame:
        """cluster_no, basis_line_no, value for every cluster with members and every basis request."""
        coords = self.space.coordinates(self.centers, [s for s, _ in self.occupied])
        basis = self.space.requests.where(F.col("line_no") != self.space.first_id).join(coords, "id")
        return basis.select(F.col("line_no").alias("basis_line_no"), F.explode(F.array(*[
            F.struct(F.lit(no).alias("cluster_no"), F.col(f"c_{s}").alias("value")) for s, no in self.occupied])).alias("x")).select(
            "x.cluster_no", "basis_line_no", "x.value")

    def model(self) -> RequestModel:
        """The clustering as tables that can be saved and applied to other requests."""
        slots = [s for s, _ in self.occupied]
        by_center = F.array(*[F.coalesce(F.col(f"t_{s}"), F.lit(0.0)) for s in slots])
        norm = F.element_at(F.array(*[F.lit(self.centers.norms[s]) for s in slots]), F.col("cluster_no"))
        return RequestModel(
            features=self.space.names.join(self.space.sums(self.centers), "fkey", "left").select("kt", "value", "fkey", by_center.alias("t")),
            pairs=self.space.pair_counts,
            fitted=self.assigned.select("k0", "k1", "k2", "k3", self._number().alias("cluster_no")),
            clusters=self.summary().withColumns({"norm": norm, "salt": F.lit(self.space.salt)}))


def fit_request_kmeans(cleaned: DataFrame, k: int = RK.K, max_iter: int = RK.MAX_ITER, seeds: list[int] | None = None,
                       store_dir: str | None = None, recompute: bool = False) -> RequestClustering | None:
    """Request k-means from the first k distinct requests (or the given seed line numbers).

    With ``store_dir`` the similarity features are taken from there if the requests are the same, unless
    ``recompute`` asks for new ones. None for fewer than two requests, which have no vectors.
    """
    space = RK.SimilaritySpace(cleaned, store_dir, recompute)
    if space.n < 2:
        return None
    fit = space.lloyd([RK.Run(space.points_of(seeds) if seeds else space.seeds(k))], max_iter=max_iter)
    return RequestClustering(space, fit.assigned, fit.centers, fit.sizes)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def request_kmeans_clustering(spark: SparkSession, base: str, export_dir: str | None = None,
                              store_dir: str | None = None, recompute: bool = False) -> DataFrame:
    """Clusters of cleaned requests (k = 5, at most 20 iterations): members, last coordinate, cost.

    The centroid file (cluster_no, a tab, last_coordinate; no header) is written to ``export_dir``, by
    default a new folder beside the job's other tables. ``store_dir`` keeps the similarity features: later
    runs over the same requests reuse them unless told to ``recompute``.
    """
    fitted = fit_request_kmeans(cleaned_similarity_input(spark, base), store_dir=store_dir, recompute=recompute)
    if fitted is None:
        return _empty(spark, SUMMARY_SCHEMA)
    scratch = fitted.space.scratch
    summary = scratch.keep(fitted.summary())
    sinks.write_tsv(summary.select("cluster_no", "last_coordinate").coalesce(1), "cluster_no", export_dir or f"{scratch.root}/centroids")
    scratch.close(summary)
    return summary


def request_cluster_members(spark: SparkSession, base: str) -> DataFrame:
    fitted = fit_request_kmeans(cleaned_similarity_input(spark, base))
    return fitted.members() if fitted else _empty(spark, MEMBERS_SCHEMA)


def request_centroids(spark: SparkSession, base: str) -> DataFrame:
    fitted = fit_request_kmeans(cleaned_similarity_input(spark, base))
    return fitted.centroids() if fitted else _empty(spark, CENTROIDS_SCHEMA)


def request_cluster_profiles(spark: SparkSession, base: str, model_dir: str | None = None, store_dir: str | None = None,
                             recompute: bool = False) -> DataFrame:
    """The address, size, path and clock minute most common in each cluster of a saved request clustering.

    The clustering saved in ``model_dir`` is loaded; if there is none yet, the log is clustered as in
    ``request_kmeans_clustering`` and saved there first. Requests of the log get their clusters from the
    loaded clustering, without fitting again.
    """
    model_dir = model_dir or work_dir(spark, "request-clustering")
    cleaned = cleaned_similarity_input(spark, base)
    if not RequestModel.is_saved(spark, model_dir):
        fitted = fit_request_kmeans(cleaned, store_dir=store_dir, recompute=recompute)
        if fitted is None:
            return _empty(spark, "cluster_no int, trait string, value string, matching bigint, members bigint")
        fitted.model().save(model_dir)
        fitted.space.scratch.close()
    return cluster_profiles(RequestModel.load(spark, model_dir).label(cleaned, Scratch(spark, "cluster-profiles")))


def runs_together(counts: list[int], room: int) -> list[list[int]]:
    """``counts`` of clusters in batches of at most ``room`` clusters; one that is larger alone has its own batch."""
    batches: list[list[int]] = []
    for k in counts:
        if batches and sum(batches[-1]) + k <= room:
            batches[-1].append(k)
        else:
            batches.append([k])
    return batches


def request_kmeans_cost_by_k(spark: SparkSession, base: str, ks: list[int] = COST_BY_K) -> DataFrame:
    """k, clusters, cost for every k. As many runs share each pass over the data as keep its tables small enough to send."""
    space = RK.SimilaritySpace(cleaned_similarity_input(spark, base))
    seeds = space.seeds(max(ks)) if space.n > 1 else []
    usable = [k for k in ks if k <= len(seeds)]
    if not usable:
        return _empty(spark, "k int, clusters int, cost double")
    rows = []
    for batch in runs_together(usable, space.slots_to_send()):
        fit = space.lloyd([RK.Run(seeds[:k]) for k in batch])
        rows += [(k, sum(fit.sizes[s] > 0 for s in fit.slot_range(r)), fit.cost(r)) for r, k in enumerate(batch)]
    space.scratch.close()
    return spark.createDataFrame(rows, "k int, clusters int, cost double")


def similarity_levels(spark: SparkSession, base: str) -> DataFrame:
    """How many cells of the similarity matrix hold each score; groups are formed of feature numbers, not of long texts."""
    return S.point_levels(RK.SimilaritySpace(cleaned_similarity_input(spark, base)).points, RK.FEATURES)


def repeated_request_groups(spark: SparkSession, base: str) -> DataFrame:
    return S.repeated_request_groups(cleaned_similarity_input(spark, base))


def similar_request_groups(spark: SparkSession, base: str, min_score: float = 1.0) -> DataFrame:
    """Groups of cleaned requests that are alike by at least ``min_score``, such as the same client fetching the same path."""
    return S.similar_request_groups(cleaned_similarity_input(spark, base), min_score)


def similarity_pairs(spark: SparkSession, base: str) -> DataFrame:
    return S.similarity_pairs(Scratch(spark, "pairs").keep(cleaned_similarity_input(spark, base)))  # read many times


def strong_similarity_pairs(spark: SparkSession, base: str, min_score: float = 1.5) -> DataFrame:
    return S.similarity_pairs(Scratch(spark, "pairs").keep(cleaned_similarity_input(spark, base)), min_score)


def fit_request_bisecting(cleaned: DataFrame, k: int = RK.K, max_iter: int = RK.MAX_ITER) -> RequestClustering | None:
    """Bisecting k-means of requests: start with one leaf and, level by level, split the largest
    divisible leaves (two or more requests with different keys) with a 2-means run inside each, until
    there are k leaves or none can divide. One job finds the seeds of all leaves, and all splits of a
    level run together. None for fewer than two requests.
    """
    space = RK.SimilaritySpace(cleaned)
    if space.n < 2:
        return None
    labels = space.points.withColumn("grp", F.lit(0))
    leaves = {0: space.n}
    whole: set[int] = set()  # leaves that a split left whole
    while len(leaves) < k:
        seeds = space.seeds_by_group(labels)
        divisible = sorted((g for g in leaves if g not in whole and len(seeds[g]) == 2), key=lambda g: (-leaves[g], g))
        if not divisible:
            break
        runs = [RK.Run(seeds[g], group=g) for g in divisible[: k - len(leaves)]]
        fit = space.lloyd(runs, groups=labels, max_iter=max_iter)
        child: dict[int, int] = {}
        for r, run in enumerate(runs):
            halves = fit.slot_range(r)
            if min(fit.sizes[s] for s in halves) == 0:
                whole.add(run.group)
                continue
            del leaves[run.group]
            for s in halves:
                child[s] = max([run.group, *leaves, *child.values()]) + 1
                leaves[child[s]] = fit.sizes[s]
        if child:
            new_grp = F.coalesce(*[F.when(F.col(f"a_{r}") == s, F.lit(child[s]))
                                   for r in range(len(runs)) for s in fit.slot_range(r) if s in child], F.col("grp"))
            labels = space.scratch.keep(fit.assigned.select(*space.points.columns, new_grp.alias("grp")), "labels")
    order = sorted(leaves)
    assigned = labels.withColumn("a_0", F.coalesce(*[F.when(F.col("grp") == g, F.lit(i)) for i, g in enumerate(order)]))
    return RequestClustering(space, assigned, *space.means(assigned, len(order)))


def request_bisecting_clustering(spark: SparkSession, base: str, k: int = RK.K) -> DataFrame:
    """Leaves of bisecting k-means of cleaned requests: cluster_no, members, last_coordinate, cost."""
    fitted = fit_request_bisecting(cleaned_similarity_input(spark, base), k)
    return fitted.summary() if fitted else _empty(spark, SUMMARY_SCHEMA)


LANDMARKS = 64


def landmark_request_kmeans(spark: SparkSession, base: str, landmarks: int = LANDMARKS, k: int = RK.K) -> DataFrame:
    """Approximate request clustering: vectors of scores against ``landmarks`` requests with distinct
    keys spread over the log, clustered with MLlib k-means (k = 5, 20 iterations, seed 42).

    Returns cluster_no, center (one coordinate per landmark), members and cost in landmark space.
    Requests with equal scores share a vector that is made once; the report counts it as often as it occurs.
    """
    from hitlens.operators import vectors as V

    scratch = Scratch(spark, "landmarks")
    cleaned = scratch.keep(cleaned_similarity_input(spark, base))
    basis = scratch.keep(S.choose_landmarks(cleaned, landmarks))
    groups = scratch.keep(S.landmark_groups(cleaned, basis))  # else the vectors' expressions would repeat the lists of known values
    shared = scratch.keep(S.landmark_vectors(groups, basis, "n", *S.KEYS).withColumnRenamed("row_id", "line_no"))
    model = V.fit_kmeans(scratch.keep(S.with_group_features(cleaned, basis, shared)), k=k)
    return V.cluster_report(model, shared, "line_no", weight="n")


def split_by_arrival(files: DataFrame, new_share: float) -> tuple[DataFrame, DataFrame]:
    """(earlier files, newly arrived files): the last ``new_share`` of arrivals are new."""
    epochs = files.select(F.unix_micros("arrived_at").cast("double").alias("t"))
    cut = epochs.approxQuantile("t", [1.0 - new_share], 0.001)[0]
    is_new = F.unix_micros("arrived_at").cast("double") > F.lit(cut)
    return files.where(~is_new).select("file_name"), files.where(is_new).select("file_name")


def assign_new_requests(spark: SparkSession, base: str, model_dir: str | None = None, new_share: float = 0.25, k: int = RK.K) -> DataFrame:
    """Assign every cleaned request of newly arrived files to the nearest center of an earlier clustering.

    The clustering saved in ``model_dir`` is loaded. If there is none yet, the cleaned requests of the
    earlier files are clustered and saved there. Returns line_no, file_name, cluster_no (numbered as in the
    earlier run) and squared distance.
    """
    model_dir = model_dir or work_dir(spark, "request-clustering")
    earlier, new = split_by_arrival(tables.table(spark, base, "log_files"), new_share)
    cleaned = S.similarity_input(parsed_requests(spark, base), "file_name")
    if not RequestModel.is_saved(spark, model_dir):
        fitted = fit_request_kmeans(cleaned.join(earlier, "file_name", "left_semi").select(*S.SIMILARITY_COLUMNS), k)
        if fitted is None:
            return _empty(spark, "line_no bigint, file_name string, cluster_no int, distance double")
        fitted.model().save(model_dir)
        fitted.space.scratch.close()
    scratch = Scratch(spark, "new-requests")
    incoming = scratch.keep(cleaned.join(new, "file_name", "left_semi"))
    labels = RequestModel.load(spark, model_dir).nearest(incoming, scratch)
    return labels.join(incoming.select("line_no", "file_name"), "line_no").select("line_no", "file_name", "cluster_no", "distance")


def console_session(spark: SparkSession, base: str, iterations: int = 5) -> DataFrame:
    """The console run: cleaned request count, request k-means with five iterations and its
    occupied clusters, and the frequent addresses with their current geo record.

    Rows: section ('cleaned', 'cluster', 'geo'), label, value, detail.
    """
    from hitlens.operators import geo

    reqs = parsed_requests(spark, base)
    cleaned = S.similarity_input(reqs)
    count = cleaned.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("cleaned").alias("section"), F.lit("requests").alias("label"), "value", F.lit(None).cast("string").alias("detail"))
    fitted = fit_request_kmeans(cleaned, max_iter=iterations)
    parts = [count]
    if fitted is not None:
        parts.append(fitted.summary().select(
            F.lit("cluster").alias("section"), F.col("cluster_no").cast("string").alias("label"),
            F.col("members").alias("value"), F.format_string("%s", F.col("last_coordinate")).alias("detail")))
    cache = geo.current_geo_records(tables.table(spark, base, "geo_responses"))
    report = geo.frequent_ip_geo_report(reqs, cache)
    parts.append(report.select(F.lit("geo").alias("section"), F.col("ip").alias("label"), F.col("requests").alias("value"),
                               F.concat_ws("/", "country_code", "region_name", "city").alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
