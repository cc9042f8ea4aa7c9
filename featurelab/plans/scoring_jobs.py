"""Jobs that apply stored models to the clean feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.vectors import distance, dot, nearest, sq_distance, subtract
from featurelab.operators.moments import vector_mean
from featurelab.operators.scoring import (
    KernelModel,
    TreeArrays,
    forest_vote_column,
    gaussian_matrix,
    kernel_margin_column,
    kmeans_assign_columns,
    linear_margin,
    linear_projection,
    pca_scores,
    predicted_sign,
    tree_leaf_column,
    tree_path_column,
    tree_votes_column,
)
from featurelab.plans.common import clean, tables, with_clean
from featurelab.sources.observations import clean_observations, labelled_by_code, labelled_by_name
from featurelab.sources.registry import collect_small, feature_set_info, guarded_broadcast, load_models, load_tree_rows

# ---------------------------------------------------------------- k-means scoring


def kmeans_assignments(spark: SparkSession, data_dir: str, model_ids: list[str] | None = None) -> DataFrame:
    """(model_id, obs_id, cluster, distance) for every stored k-means model and its set's clean rows."""
    t = tables(spark, data_dir)
    models = load_models(t.models, t.model_vectors, kinds=["kmeans"], model_ids=model_ids)
    parts = []
    for mid, m in sorted(models.items()):
        rows = clean_observations(t.observations, t.feature_sets, m.feature_set)
        cluster, dist = kmeans_assign_columns(m.matrix("centroid"), F.col("features"))
        parts.append(rows.select(F.lit(mid).alias("model_id"), "obs_id", "subject", cluster.alias("cluster"), dist.alias("distance")))
    if not parts:
        raise ValueError("no k-means model is registered")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centroid (Euclidean, ties to the lowest cluster) per model and clean row."""
    return kmeans_assignments(spark, data_dir).select("model_id", "obs_id", "cluster", "distance")


ASSIGNED_SQL = """
cents AS (
  SELECT mv.model_id, m.feature_set, mv.slot AS cluster, mv.vec
  FROM model_vectors mv JOIN models m USING (model_id)
  WHERE m.kind = 'kmeans' AND mv.role = 'centroid'
),
dists AS (
  SELECT c.model_id, r.obs_id, r.subject, c.cluster,
         sqrt(list_sum(list_transform(list_zip(r.features, c.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM clean r JOIN cents c USING (feature_set)
),
assigned AS (
  SELECT model_id, obs_id, subject, CAST(cluster AS INTEGER) AS cluster, distance FROM (
    SELECT d.*, row_number() OVER (PARTITION BY model_id, obs_id ORDER BY distance, cluster) AS rn FROM dists d
  ) WHERE rn = 1
)"""

KMEANS_ASSIGN_SQL = with_clean(ASSIGNED_SQL.strip() + "\nSELECT model_id, obs_id, cluster, distance FROM assigned")


def kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaging step from the stored centroids: new centroid, row count and shift per cluster."""
    t = tables(spark, data_dir)
    models = load_models(t.models, t.model_vectors, kinds=["kmeans"])
    assigned = kmeans_assignments(spark, data_dir)
    feats = []
    for mid, m in sorted(models.items()):
        feats.append(clean_observations(t.observations, t.feature_sets, m.feature_set).select(F.lit(mid).alias("model_id"), "obs_id", "features"))
    rows = feats[0]
    for p in feats[1:]:
        rows = rows.unionByName(p)
    joined = assigned.join(rows, ["model_id", "obs_id"])
    means = vector_mean(joined, ["model_id", "cluster"], count_name="n_rows")
    stored = spark.createDataFrame(
        [(mid, int(c), [float(v) for v in vec]) for mid, m in models.items() for c, vec in sorted(m.vectors["centroid"].items())],
        "model_id string, cluster int, stored array<double>",
    )
    out = stored.join(means, ["model_id", "cluster"], "left")
    new = F.coalesce(F.col("mean"), F.col("stored"))
    return out.select(
        "model_id",
        "cluster",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        new.alias("centroid"),
        distance(F.col("stored"), new).alias("shift"),
    )


KMEANS_UPDATE_SQL = with_clean(
    ASSIGNED_SQL.strip()
    + """,
cents2 AS (
  SELECT mv.model_id, CAST(mv.slot AS INTEGER) AS cluster, mv.vec FROM model_vectors mv JOIN models m USING (model_id)
  WHERE m.kind = 'kmeans' AND mv.role = 'centroid'
),
ex AS (
  SELECT a.model_id, a.cluster, g.i, r.features[g.i] AS x
  FROM assigned a JOIN clean r USING (obs_id), LATERAL (SELECT unnest(range(1, len(r.features) + 1)) AS i) g
),
means AS (
  SELECT model_id, cluster, list(m ORDER BY i) AS mean FROM (SELECT model_id, cluster, i, avg(x) AS m FROM ex GROUP BY ALL) GROUP BY ALL
),
counts AS (SELECT model_id, cluster, count(*) AS n FROM assigned GROUP BY ALL)
SELECT c.model_id, c.cluster, CAST(coalesce(n.n, 0) AS BIGINT) AS n_rows, coalesce(m.mean, c.vec) AS centroid,
  sqrt(list_sum(list_transform(list_zip(c.vec, coalesce(m.mean, c.vec)), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS shift
FROM cents2 c LEFT JOIN means m USING (model_id, cluster) LEFT JOIN counts n USING (model_id, cluster)
"""
)


def subject_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each rig's soil readings spread over the clusters of km_soil_v3."""
    a = kmeans_assignments(spark, data_dir, ["km_soil_v3"])
    g = a.groupBy("subject", "cluster").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("distance").alias("mean_distance"))
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("subject"))
    return g.select("subject", "cluster", "n_rows", share.alias("share"), "mean_distance")


SUBJECT_CLUSTER_MIX_SQL = with_clean(
    ASSIGNED_SQL.strip()
    + """
SELECT subject, cluster, count(*)::BIGINT AS n_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share, avg(distance) AS mean_distance
FROM assigned WHERE model_id = 'km_soil_v3' GROUP BY subject, cluster
"""
)

# ---------------------------------------------------------------- class means and centring


def class_mean_table(clean_df: DataFrame) -> DataFrame:
    """(feature_set, label_code, n_rows, mean) over rows with a valid class code."""
    return vector_mean(labelled_by_code(clean_df), ["feature_set", "label_code"])


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and element-wise mean vector per labelled feature set and class code."""
    return class_mean_table(clean(spark, data_dir)).select("feature_set", "label_code", "n_rows", "mean")


CLASS_MEANS_SQL = with_clean(
    """
ex AS (
  SELECT feature_set, label_code, g.i, features[g.i] AS x
  FROM clean, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS i) g WHERE label_code IS NOT NULL
),
means AS (
  SELECT feature_set, label_code, list(m ORDER BY i) AS mean
  FROM (SELECT feature_set, label_code, i, avg(x) AS m FROM ex GROUP BY ALL) GROUP BY ALL
)
SELECT feature_set, label_code, n_rows, mean FROM means
JOIN (SELECT feature_set, label_code, count(*)::BIGINT AS n_rows FROM clean WHERE label_code IS NOT NULL GROUP BY ALL) USING (feature_set, label_code)
"""
)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row of a labelled set goes to its nearest class mean; size and tightness per class."""
    rows = clean(spark, data_dir)
    means = class_mean_table(rows)
    per_set = means.groupBy("feature_set").agg(F.sort_array(F.collect_list(F.struct("label_code", "mean"))).alias("_m"))
    per_set = guarded_broadcast(per_set.select("feature_set", F.transform("_m", lambda s: s["label_code"]).alias("_codes"), F.transform("_m", lambda s: s["mean"]).alias("_means")))
    joined = rows.join(per_set, "feature_set")
    idx, dist = nearest(F.col("_means"), F.col("features"))
    scored = joined.select("feature_set", F.element_at("_codes", idx + 1).alias("cluster"), dist.alias("distance"))
    return scored.groupBy("feature_set", "cluster").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("distance").alias("mean_distance"))


CLUSTER_PROFILE_SQL = with_clean(
    """
ex AS (
  SELECT feature_set, label_code, g.i, features[g.i] AS x
  FROM clean, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS i) g WHERE label_code IS NOT NULL
),
means AS (
  SELECT feature_set, label_code, list(m ORDER BY i) AS mean
  FROM (SELECT feature_set, label_code, i, avg(x) AS m FROM ex GROUP BY ALL) GROUP BY ALL
),
d AS (
  SELECT r.feature_set, r.obs_id, m.label_code,
    sqrt(list_sum(list_transform(list_zip(r.features, m.mean), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM clean r JOIN means m USING (feature_set)
),
best AS (
  SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY feature_set, obs_id ORDER BY distance, label_code) AS rn FROM d) WHERE rn = 1
)
SELECT feature_set, CAST(label_code AS INTEGER) AS cluster, count(*)::BIGINT AS n_rows, avg(distance) AS mean_distance
FROM best GROUP BY ALL
"""
)


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean vector minus its feature set's column means."""
    rows = clean(spark, data_dir)
    means = guarded_broadcast(vector_mean(rows, ["feature_set"]).select("feature_set", F.col("mean").alias("_mu")))
    return rows.join(means, "feature_set").select("obs_id", "feature_set", subtract(F.col("features"), F.col("_mu")).alias("centered"))


CENTER_FEATURES_SQL = with_clean(
    """
ex AS (SELECT feature_set, g.i, features[g.i] AS x FROM clean, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS i) g),
means AS (SELECT feature_set, list(m ORDER BY i) AS mu FROM (SELECT feature_set, i, avg(x) AS m FROM ex GROUP BY ALL) GROUP BY ALL)
SELECT obs_id, feature_set, list_transform(list_zip(features, mu), lambda p: p[1] - p[2]) AS centered
FROM clean JOIN means USING (feature_set)
"""
)

# ---------------------------------------------------------------- stored projections


def pca_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of clean doc_embed rows under the stored PCA model pca_doc_v2."""
    t = tables(spark, data_dir)
    m = load_models(t.models, t.model_vectors, model_ids=["pca_doc_v2"])["pca_doc_v2"]
    rows = clean_observations(t.observations, t.feature_sets, m.feature_set)
    return rows.select("obs_id", pca_scores(m.vector("mean"), m.matrix("component"), F.col("features")).alias("scores"))


def _slot_matrix_sql(model_id: str, role: str) -> str:
    return f"""
mats AS (
  SELECT list(vec ORDER BY slot) AS vs FROM model_vectors WHERE model_id = '{model_id}' AND role = '{role}'
)"""


PCA_TRANSFORM_SQL = with_clean(
    _slot_matrix_sql("pca_doc_v2", "component").strip()
    + """,
mu AS (SELECT vec AS m FROM model_vectors WHERE model_id = 'pca_doc_v2' AND role = 'mean')
SELECT obs_id, list_transform(vs, lambda v: list_sum(list_transform(list_zip(list_transform(list_zip(features, m), lambda p: p[1] - p[2]), v), lambda q: q[1] * q[2]))) AS scores
FROM clean, mats, mu WHERE feature_set = 'doc_embed'
"""
)


def fld_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection of clean nir_spectra rows on the stored discriminants of fld_nir_v1, not centred."""
    t = tables(spark, data_dir)
    m = load_models(t.models, t.model_vectors, model_ids=["fld_nir_v1"])["fld_nir_v1"]
    rows = clean_observations(t.observations, t.feature_sets, m.feature_set)
    return rows.select("obs_id", linear_projection(m.matrix("discriminant"), F.col("features")).alias("projection"))


FLD_TRANSFORM_SQL = with_clean(
    _slot_matrix_sql("fld_nir_v1", "discriminant").strip()
    + """
SELECT obs_id, list_transform(vs, lambda v: list_sum(list_transform(list_zip(features, v), lambda q: q[1] * q[2]))) AS projection
FROM clean, mats WHERE feature_set = 'nir_spectra'
"""
)


def random_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean doc_embed rows under the seeded Gaussian projection of model rp_doc_v1."""
    t = tables(spark, data_dir)
    m = load_models(t.models, t.model_vectors, model_ids=["rp_doc_v1"])["rp_doc_v1"]
    dim = feature_set_info(t.feature_sets)[m.feature_set].dim
    matrix = gaussian_matrix(int(m.seed), int(m.n_outputs), dim)
    rows = clean_observations(t.observations, t.feature_sets, m.feature_set)
    return rows.select("obs_id", linear_projection(matrix, F.col("features")).alias("projected"))


def random_projection_table(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Every feature set's clean rows projected to ``k`` dimensions with a seeded Gaussian matrix.

    The fit reads only each set's dim, so the matrices are built from the
    registry and the rows are projected in one pass, with no shuffle.
    """
    t = tables(spark, data_dir)
    info = feature_set_info(t.feature_sets)
    rows = clean_observations(t.observations, t.feature_sets)
    proj = None
    for name in sorted(info):
        expr = linear_projection(gaussian_matrix(seed, k, info[name].dim), F.col("features"))
        proj = F.when(F.col("feature_set") == name, expr) if proj is None else proj.when(F.col("feature_set") == name, expr)
    return rows.select("obs_id", "feature_set", proj.alias("projected"))


def random_projection_fit_transform(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    """Write the projected table partitioned by feature_set as a new committed version and return it."""
    from featurelab.sources.tables import new_run_path, write_versioned

    path = write_versioned(random_projection_table(spark, data_dir, k, seed), new_run_path(spark, "random_projection_fit_transform"), ["feature_set"])
    return spark.read.parquet(path).select("obs_id", "feature_set", "projected")


# ---------------------------------------------------------------- SVMs


def svm_linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin ``w · x − b`` of clean loan_tab rows under svm_lin_loan_v2, on raw features."""
    t = tables(spark, data_dir)
    m = load_models(t.models, t.model_vectors, model_ids=["svm_lin_loan_v2"])["svm_lin_loan_v2"]
    rows = clean_observations(t.observations, t.feature_sets, m.feature_set)
    return rows.select("obs_id", linear_margin(m.vector("weights"), m.bias, F.col("features")).alias("margin"))


SVM_LINEAR_SCORE_SQL = with_clean(
    """
w AS (SELECT vec FROM model_vectors WHERE model_id = 'svm_lin_loan_v2' AND role = 'weights' AND slot = 0),
b AS (SELECT bias FROM models WHERE model_id = 'svm_lin_loan_v2')
SELECT obs_id, list_sum(list_transform(list_zip(features, vec), lambda q: q[1] * q[2])) - bias AS margin FROM clean, w, b WHERE feature_set = 'loan_tab'
"""
)


def _kernel_models(t, model_ids=None) -> dict[str, KernelModel]:
    models = load_models(t.models, t.model_vectors, kinds=["kernel_svm"], model_ids=model_ids)
    return {mid: KernelModel.from_model(m) for mid, m in models.items()}


def _rows_for_models(spark, t, kinds: list[str]) -> DataFrame:
    """Clean rows paired with every model of the given kinds registered for their feature set."""
    models = guarded_broadcast(t.models.filter(F.col("kind").isin(kinds)).select("model_id", "kind", "feature_set"))
    sets = [r.feature_set for r in collect_small(models.select("feature_set").distinct(), what="models")]
    parts = None
    for fs in sorted(sets):
        rows = clean_observations(t.observations, t.feature_sets, fs)
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.join(models, "feature_set")


def svm_kernel_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin ``Σ αᵢ yᵢ K(sᵢ, x) − b`` of every clean bearing_vib row under each stored kernel SVM."""
    t = tables(spark, data_dir)
    kms = _kernel_models(t)
    rows = _rows_for_models(spark, t, ["kernel_svm"])
    return rows.select("model_id", "obs_id", kernel_margin_column(spark, kms, F.col("model_id"), F.col("features")).alias("margin"))


KERNEL_TERMS_SQL = """
sv AS (
  SELECT mv.model_id, m.feature_set, m.kernel, m.gamma, m.bias, mv.vec, mv.sv_label, mv.alpha
  FROM model_vectors mv JOIN models m USING (model_id) WHERE m.kind = 'kernel_svm' AND mv.role = 'support'
),
kscore AS (
  SELECT s.model_id, r.obs_id,
    sum(s.alpha * s.sv_label * CASE WHEN s.kernel = 'linear' THEN list_sum(list_transform(list_zip(r.features, s.vec), lambda q: q[1] * q[2]))
      ELSE exp(-s.gamma * list_sum(list_transform(list_zip(r.features, s.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END)
      - any_value(s.bias) AS margin
  FROM clean r JOIN sv s USING (feature_set) GROUP BY ALL
)"""

SVM_KERNEL_SCORE_SQL = with_clean(KERNEL_TERMS_SQL.strip() + "\nSELECT model_id, obs_id, margin FROM kscore")


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class (-1, +1, 0 on the boundary) of every clean row under every SVM of its set."""
    t = tables(spark, data_dir)
    kms = _kernel_models(t)
    linear = load_models(t.models, t.model_vectors, kinds=["linear_svm"])
    rows = _rows_for_models(spark, t, ["linear_svm", "kernel_svm"])
    margin = kernel_margin_column(spark, kms, F.col("model_id"), F.col("features"))
    lin = None
    for mid, m in sorted(linear.items()):
        e = linear_margin(m.vector("weights"), m.bias, F.col("features"))
        lin = F.when(F.col("model_id") == mid, e) if lin is None else lin.when(F.col("model_id") == mid, e)
    if lin is not None:
        margin = F.when(F.col("kind") == "linear_svm", lin).otherwise(margin)
    scored = rows.select("model_id", "obs_id", margin.alias("margin"))
    return scored.select("model_id", "obs_id", "margin", predicted_sign(F.col("margin")).alias("predicted"))


SVM_PREDICT_SQL = with_clean(
    KERNEL_TERMS_SQL.strip()
    + """,
lin AS (
  SELECT m.model_id, r.obs_id, list_sum(list_transform(list_zip(r.features, mv.vec), lambda q: q[1] * q[2])) - m.bias AS margin
  FROM clean r JOIN models m USING (feature_set) JOIN model_vectors mv ON mv.model_id = m.model_id AND mv.role = 'weights'
  WHERE m.kind = 'linear_svm'
),
allm AS (SELECT * FROM kscore UNION ALL SELECT * FROM lin)
SELECT model_id, obs_id, margin, CAST(sign(margin) AS INTEGER) AS predicted FROM allm
"""
)


def _support_table(t, model_id: str) -> DataFrame:
    sv = t.model_vectors.filter((F.col("model_id") == model_id) & (F.col("role") == "support")).dropDuplicates(["slot"])
    fs = t.models.filter(F.col("model_id") == model_id).select("model_id", "feature_set")
    return guarded_broadcast(sv.join(fs, "model_id").select("feature_set", "slot", F.col("vec").alias("_sv"), "model_id"))


def _support_pairs(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    """Each support vector of the model paired with each clean row of its feature set.

    The support table is model-sized and checked before it is broadcast; the
    rows stream past it in place, with no shuffle.
    """
    t = tables(spark, data_dir)
    sv = _support_table(t, model_id)
    fs = collect_small(sv.select("feature_set").distinct(), what="support vectors")[0].feature_set
    rows = clean_observations(t.observations, t.feature_sets, fs)
    return rows.join(sv, "feature_set")


def pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance between every support vector of svm_rbf_bearing_v1 and every clean bearing_vib row."""
    pairs = _support_pairs(spark, data_dir, "svm_rbf_bearing_v1")
    return pairs.select("slot", "obs_id", distance(F.col("_sv"), F.col("features")).alias("distance"))


def _pairs_sql(model_id: str, value: str) -> str:
    return with_clean(
        f"""
sv AS (SELECT mv.slot, mv.vec, m.feature_set, m.gamma FROM model_vectors mv JOIN models m USING (model_id)
       WHERE mv.model_id = '{model_id}' AND mv.role = 'support')
SELECT CAST(sv.slot AS INTEGER) AS slot, r.obs_id, {value} FROM clean r JOIN sv USING (feature_set)
"""
    )


SQDIST_SQL = "list_sum(list_transform(list_zip(sv.vec, r.features), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"
PAIRWISE_DISTANCE_SQL = _pairs_sql("svm_rbf_bearing_v1", f"sqrt({SQDIST_SQL}) AS distance")


def linear_kernel(spark: SparkSession, data_dir: str, offset: float = 0.0) -> DataFrame:
    """``a · b + offset`` between every support vector of svm_lin_bearing_v1 and every clean bearing_vib row."""
    pairs = _support_pairs(spark, data_dir, "svm_lin_bearing_v1")
    return pairs.select("slot", "obs_id", (dot(F.col("_sv"), F.col("features")) + F.lit(float(offset))).alias("value"))


LINEAR_KERNEL_SQL = _pairs_sql("svm_lin_bearing_v1", "list_sum(list_transform(list_zip(sv.vec, r.features), lambda q: q[1] * q[2])) + 0.0 AS value")


def rbf_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """``exp(−γ ‖a − b‖²)`` between every support vector of svm_rbf_bearing_v1 and every clean bearing_vib row."""
    t = tables(spark, data_dir)
    gamma = collect_small(t.models.filter(F.col("model_id") == "svm_rbf_bearing_v1").select("gamma"), what="models")[0].gamma
    pairs = _support_pairs(spark, data_dir, "svm_rbf_bearing_v1")
    return pairs.select("slot", "obs_id", F.exp(F.lit(-float(gamma)) * sq_distance(F.col("_sv"), F.col("features"))).alias("value"))


RBF_KERNEL_SQL = _pairs_sql("svm_rbf_bearing_v1", f"exp(-sv.gamma * {SQDIST_SQL}) AS value")


def dual_objective_table(spark: SparkSession, support: DataFrame, kms: dict[str, KernelModel]) -> DataFrame:
    """``Σα − ½ Σᵢ Σⱼ αᵢαⱼyᵢyⱼK(xᵢ, xⱼ)`` per model, without materialising the pairs.

    Each support row gets ``fⱼ = Σᵢ αᵢyᵢK(xᵢ, xⱼ)`` from the broadcast model in
    NumPy; the double sum is then ``Σⱼ αⱼyⱼfⱼ``.
    """
    biases = {mid: km.bias for mid, km in kms.items()}
    f = kernel_margin_column(spark, kms, F.col("model_id"), F.col("vec"))
    bias = F.create_map(*[x for mid, b in biases.items() for x in (F.lit(mid), F.lit(float(b)))])
    scored = support.select("model_id", "alpha", "sv_label", (f + bias[F.col("model_id")]).alias("_f"))
    return scored.groupBy("model_id").agg(
        F.sum((F.col("alpha") > 0).cast("int")).cast("int").alias("n_support"),
        F.sum("alpha").alias("sum_alpha"),
        (F.sum("alpha") - F.lit(0.5) * F.sum(F.col("alpha") * F.col("sv_label") * F.col("_f"))).alias("objective"),
    )


def svm_dual_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dual objective of each stored kernel SVM over its support rows, diagonal included."""
    t = tables(spark, data_dir)
    kms = _kernel_models(t)
    support = t.model_vectors.filter((F.col("role") == "support") & F.col("model_id").isin(list(kms))).dropDuplicates(["model_id", "slot"])
    return dual_objective_table(spark, support, kms)


SVM_DUAL_OBJECTIVE_SQL = """
WITH sv AS (
  SELECT mv.model_id, m.kernel, m.gamma, mv.slot, mv.vec, mv.sv_label, mv.alpha
  FROM model_vectors mv JOIN models m USING (model_id) WHERE m.kind = 'kernel_svm' AND mv.role = 'support'
),
pairs AS (
  SELECT a.model_id, sum(a.alpha * b.alpha * a.sv_label * b.sv_label *
    CASE WHEN a.kernel = 'linear' THEN list_sum(list_transform(list_zip(a.vec, b.vec), lambda q: q[1] * q[2]))
    ELSE exp(-a.gamma * list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) END) AS q
  FROM sv a JOIN sv b USING (model_id) GROUP BY ALL
),
s AS (SELECT model_id, CAST(sum(CASE WHEN alpha > 0 THEN 1 ELSE 0 END) AS INTEGER) AS n_support, sum(alpha) AS sum_alpha FROM sv GROUP BY ALL)
SELECT model_id, n_support, sum_alpha, sum_alpha - 0.5 * q AS objective FROM s JOIN pairs USING (model_id)
"""

# ---------------------------------------------------------------- trees and forests


def stored_trees(t, model_id: str) -> TreeArrays:
    return TreeArrays.from_rows(load_tree_rows(t.tree_nodes, model_id))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf label and leaf node of every clean gait_imu row under the stored tree dt_gait_v1."""
    t = tables(spark, data_dir)
    tree = stored_trees(t, "dt_gait_v1")
    rows = clean_observations(t.observations, t.feature_sets, "gait_imu")
    leaf = tree_leaf_column(spark, tree, F.col("features"))
    return rows.select("obs_id", leaf.alias("_l")).select("obs_id", F.col("_l.label").alias("predicted"), F.col("_l.leaf_node").alias("leaf_node"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node on each clean gait_imu row's path through dt_gait_v1, root first, leaf last."""
    t = tables(spark, data_dir)
    tree = stored_trees(t, "dt_gait_v1")
    rows = clean_observations(t.observations, t.feature_sets, "gait_imu")
    path = tree_path_column(spark, tree, F.col("features"))
    return rows.select("obs_id", F.posexplode(path).alias("depth", "node_id")).select("obs_id", F.col("depth").cast("int").alias("depth"), "node_id")


def forest_tree_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree's leaf label for every clean leaf_scan row under the stored forest rf_leaf_v4."""
    t = tables(spark, data_dir)
    forest = stored_trees(t, "rf_leaf_v4")
    rows = clean_observations(t.observations, t.feature_sets, "leaf_scan")
    votes = tree_votes_column(spark, forest, F.col("features"))
    return rows.select("obs_id", F.explode(votes).alias("_v")).select("obs_id", F.col("_v.tree_id").alias("tree_id"), F.col("_v.label").alias("label"))


def forest_predictions(spark: SparkSession, data_dir: str, model_id: str = "rf_leaf_v4", feature_set: str = "leaf_scan") -> DataFrame:
    t = tables(spark, data_dir)
    forest = stored_trees(t, model_id)
    rows = clean_observations(t.observations, t.feature_sets, feature_set)
    voted = forest_vote_column(spark, {model_id: forest}, F.lit(model_id), F.col("features"))
    return rows.select("obs_id", "label", voted.alias("_v")).select("obs_id", "label", F.col("_v.label").alias("predicted"), F.col("_v.n_votes").alias("n_votes"))


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard majority vote of rf_leaf_v4's trees for every clean leaf_scan row; ties to the smallest label."""
    return forest_predictions(spark, data_dir).select("obs_id", "predicted", "n_votes")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(actual, predicted) counts of rf_leaf_v4 over the labelled clean leaf_scan rows."""
    p = labelled_by_name(forest_predictions(spark, data_dir))
    return p.groupBy(F.col("label").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n_rows"))


TREE_WALK_SQL = """
nodes AS (SELECT * FROM tree_nodes WHERE model_id = '{model}'),
walk AS (
  SELECT r.obs_id, r.features, n.tree_id, n.node_id, n.depth, n.feature, n.threshold, n.leaf_label
  FROM clean r JOIN nodes n ON n.node_id = 1 WHERE r.feature_set = '{fs}'
  UNION ALL
  SELECT w.obs_id, w.features, n.tree_id, n.node_id, n.depth, n.feature, n.threshold, n.leaf_label
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id
   AND n.node_id = CASE WHEN w.features[w.feature + 1] <= w.threshold THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  WHERE w.feature IS NOT NULL
)"""

TREE_PREDICT_SQL = with_clean(
    TREE_WALK_SQL.format(model="dt_gait_v1", fs="gait_imu").strip()
    + "\nSELECT obs_id, leaf_label AS predicted, node_id AS leaf_node FROM walk WHERE feature IS NULL",
    recursive=True,
)

SPLIT_ROWS_SQL = with_clean(
    TREE_WALK_SQL.format(model="dt_gait_v1", fs="gait_imu").strip()
    + "\nSELECT obs_id, CAST(depth AS INTEGER) AS depth, node_id FROM walk",
    recursive=True,
)

FOREST_TREE_VOTES_SQL = with_clean(
    TREE_WALK_SQL.format(model="rf_leaf_v4", fs="leaf_scan").strip()
    + "\nSELECT obs_id, tree_id, leaf_label AS label FROM walk WHERE feature IS NULL",
    recursive=True,
)

FOREST_VOTE_SQL = """
votes AS (SELECT obs_id, leaf_label AS lab, count(*) AS n FROM walk WHERE feature IS NULL GROUP BY ALL),
voted AS (
  SELECT obs_id, lab AS predicted, CAST(n AS INTEGER) AS n_votes FROM (
    SELECT v.*, row_number() OVER (PARTITION BY obs_id ORDER BY n DESC, lab COLLATE "binary") AS rn FROM votes v
  ) WHERE rn = 1
)"""

FOREST_PREDICT_SQL = with_clean(
    TREE_WALK_SQL.format(model="rf_leaf_v4", fs="leaf_scan").strip()
    + ",\n"
    + FOREST_VOTE_SQL.strip()
    + "\nSELECT obs_id, predicted, n_votes FROM voted",
    recursive=True,
)

CONFUSION_COUNTS_SQL = with_clean(
    TREE_WALK_SQL.format(model="rf_leaf_v4", fs="leaf_scan").strip()
    + ",\n"
    + FOREST_VOTE_SQL.strip()
    + "\nSELECT c.label AS actual, v.predicted, count(*)::BIGINT AS n_rows FROM voted v JOIN clean c USING (obs_id) WHERE c.label IS NOT NULL GROUP BY ALL",
    recursive=True,
)

