"""Reference SQL for the reports that plain SQL can state exactly.

Each constant is a self-contained query over the warehouse tables
(bank_txns, campaign_responses, segment_labels, segment_models, ...),
registered as views under those names, in an ANSI dialect that DuckDB runs.
The test suite runs them next to the Spark reports and compares the rows.
They are deliberately naive (one window or aggregate per rule) so that they
check the distributed plans rather than mirror them.
"""

from cohortlens.schemas import FEATURES

_CUR = """cur AS (
  SELECT txn_id, customer_id, transaction_date, amount, channel, product_type,
         balance, age, tenure_months, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn
        FROM bank_txns)
  WHERE rn = 1)"""

_FEATS = """feats AS (
  SELECT customer_id,
         CAST((epoch_us((SELECT max(transaction_date) FROM cur)) - epoch_us(max(transaction_date)))
              // 86400000000 AS BIGINT) AS recency,
         count(transaction_date) AS frequency,
         coalesce(sum(amount), 0.0) AS monetary,
         avg(amount) AS avg_txn_amount,
         coalesce(stddev_samp(amount), 0.0) AS std_txn_amount,
         avg(CASE WHEN channel = 'digital' THEN 1.0 ELSE 0.0 END) AS digital_ratio,
         count(DISTINCT product_type) AS unique_products,
         avg(balance) AS avg_balance,
         arg_min(age, txn_id) FILTER (WHERE age IS NOT NULL) AS age,
         arg_min(tenure_months, txn_id) FILTER (WHERE tenure_months IS NOT NULL) AS tenure_months
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

_ALL_PRESENT = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
_FEATURE_LIST = ", ".join(FEATURES)

_COMPLETE = f"complete AS (SELECT * FROM feats WHERE {_ALL_PRESENT})"
_LABELLED = f"""labelled AS (
  SELECT f.customer_id, l.cluster, {", ".join("f." + c for c in FEATURES)}
  FROM feats f JOIN segment_labels l ON f.customer_id = l.customer_id)"""
_COMPLETE_LABELLED = f"complete_labelled AS (SELECT * FROM labelled WHERE {_ALL_PRESENT})"
_TRAINING = """outcomes AS (
  SELECT customer_id, CAST(max(responded) AS INTEGER) AS responded FROM campaign_responses
  WHERE customer_id IS NOT NULL AND responded IS NOT NULL GROUP BY customer_id),
training AS (
  SELECT c.*, o.responded FROM complete_labelled c LEFT JOIN outcomes o ON c.customer_id = o.customer_id)"""
_ELIGIBILITY = """eligibility AS (
  SELECT cluster, count(*) AS n_rows, CAST(sum(responded) AS BIGINT) AS n_positive,
         CASE WHEN cluster = -1 THEN 'noise'
              WHEN count(*) < 100 THEN 'too_small'
              WHEN min(responded) = max(responded) THEN 'single_class'
              ELSE 'trainable' END AS status
  FROM training WHERE responded IS NOT NULL GROUP BY cluster),
trainable AS (
  SELECT t.* FROM training t JOIN eligibility e ON t.cluster = e.cluster
  WHERE t.responded IS NOT NULL AND e.status = 'trainable')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LATEST_TRANSACTIONS_SQL = _with(_CUR) + "SELECT * FROM cur"

VALIDATE_TRANSACTIONS_SQL = """
SELECT txn_id, loaded_at, customer_id, reason FROM (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer'
                 WHEN transaction_date IS NULL THEN 'missing_date'
                 WHEN transaction_date < TIMESTAMP '2000-01-01 00:00:00'
                      OR transaction_date > loaded_at THEN 'date_out_of_range'
                 WHEN amount IS NULL THEN 'missing_amount' END AS reason
  FROM (SELECT DISTINCT * FROM bank_txns))
WHERE reason IS NOT NULL"""

TRAILING_12M_TRANSACTIONS_SQL = _with(_CUR) + """
SELECT cur.* FROM cur, (SELECT max(transaction_date) AS as_of FROM cur) b
WHERE cur.transaction_date > b.as_of - INTERVAL 12 MONTH AND cur.transaction_date <= b.as_of"""

TRANSACTION_SNAPSHOT_DATE_SQL = _with(_CUR) + "SELECT max(transaction_date) AS snapshot_date FROM cur"

RFM_FEATURES_SQL = _with(_CUR, _FEATS) + "SELECT customer_id, recency, frequency, monetary FROM feats"

BEHAVIOURAL_FEATURES_SQL = _with(_CUR, _FEATS) + (
    "SELECT customer_id, avg_txn_amount, std_txn_amount, digital_ratio, unique_products, avg_balance FROM feats"
)

CUSTOMER_DEMOGRAPHICS_SQL = _with(_CUR, _FEATS) + "SELECT customer_id, age, tenure_months FROM feats"

CUSTOMER_FEATURES_SQL = _with(_CUR, _FEATS) + "SELECT * FROM feats"

_NULL_NAMES = ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in FEATURES)
VALIDATE_FEATURES_SQL = _with(_CUR, _FEATS) + f"""
SELECT customer_id, null_features, CAST(len(null_features) AS INTEGER) AS n_null FROM (
  SELECT customer_id, list_filter([{_NULL_NAMES}], lambda x: x IS NOT NULL) AS null_features FROM feats)
WHERE len(null_features) > 0"""

FEATURE_SCALING_STATS_SQL = _with(_CUR, _FEATS, _COMPLETE) + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, {i + 1} AS position, avg({f}) AS mean, stddev_pop({f}) AS sd,
       CAST(min({f}) AS DOUBLE) AS min_value, CAST(max({f}) AS DOUBLE) AS max_value,
       CASE WHEN min({f}) = max({f}) THEN 1.0 ELSE stddev_pop({f}) END AS scale FROM complete"""
    for i, f in enumerate(FEATURES)
)

_STATS_COLS = ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}, min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in FEATURES
)
_Z_COLS = ", ".join(f"CASE WHEN lo_{f} = hi_{f} THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}" for f in FEATURES)

STANDARDIZE_FEATURES_SQL = _with(_CUR, _FEATS, _COMPLETE, f"st AS (SELECT {_STATS_COLS} FROM complete)") + (
    f"SELECT customer_id, {_Z_COLS} FROM complete, st"
)

STANDARDIZE_WITHIN_SEGMENT_SQL = _with(
    _CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED,
    f"st AS (SELECT cluster AS st_cluster, {_STATS_COLS} FROM complete_labelled GROUP BY cluster)",
) + f"SELECT customer_id, cluster, {_Z_COLS} FROM complete_labelled JOIN st ON cluster = st_cluster"

CLUSTER_CENSUS_SQL = """
SELECT count(DISTINCT CASE WHEN cluster <> -1 THEN cluster END) AS n_clusters,
       count(*) FILTER (WHERE cluster = -1) AS n_noise,
       count(DISTINCT cluster) AS n_labels,
       count(*) AS n_customers
FROM segment_labels"""

LIST_SEGMENTS_SQL = _with(_CUR, _FEATS, _LABELLED) + "SELECT DISTINCT cluster FROM labelled ORDER BY cluster"

_PROFILE_COLS = ", ".join(f"round_even(100 * avg({f}), 0) / 100 AS {f}" for f in FEATURES)
_PROFILE = f"profile AS (SELECT cluster, {_PROFILE_COLS}, count(*) AS n_customers FROM labelled GROUP BY cluster)"
_THRESHOLDS = """thresholds AS (
  SELECT quantile_cont(monetary, 0.75) AS monetary_p75,
         quantile_cont(frequency, 0.75) AS frequency_p75,
         quantile_cont(recency, 0.25) AS recency_p25 FROM profile)"""

PROFILE_CLUSTERS_SQL = _with(_CUR, _FEATS, _LABELLED, _PROFILE, _THRESHOLDS) + """
SELECT profile.*,
       CASE WHEN monetary > monetary_p75 THEN 'High Value'
            WHEN frequency > frequency_p75 THEN 'High Frequency'
            WHEN recency < recency_p25 THEN 'Recently Active'
            ELSE 'At Risk / Dormant' END AS segment_name
FROM profile, thresholds"""

PROFILE_THRESHOLDS_SQL = _with(_CUR, _FEATS, _LABELLED, _PROFILE, _THRESHOLDS) + "SELECT * FROM thresholds"

ATTACH_RESPONSES_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _TRAINING) + "SELECT * FROM training"

SEGMENT_RESPONSE_RATES_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _TRAINING) + """
SELECT cluster, count(*) AS n_customers, CAST(sum(responded) AS BIGINT) AS n_responded,
       sum(responded) / count(*) AS response_rate
FROM training WHERE responded IS NOT NULL GROUP BY cluster"""

SEGMENT_ELIGIBILITY_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _TRAINING, _ELIGIBILITY) + (
    "SELECT * FROM eligibility"
)

BALANCED_CLASS_WEIGHTS_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _TRAINING, _ELIGIBILITY) + """
SELECT customer_id, cluster, responded,
       count(*) OVER (PARTITION BY cluster) / (2.0 * count(*) OVER (PARTITION BY cluster, responded)) AS weight
FROM trainable"""

_FOLD_BOUNDS = []
for _f in range(5):
    _FOLD_BOUNDS.append(
        " + ".join(
            f"(floor((o + m - 1 - {g}) / 5.0) - floor((o - 1 - {g}) / 5.0))" for g in range(_f + 1)
        )
    )
_FOLD_CASE = "CASE " + " ".join(f"WHEN pos < {b} THEN {i}" for i, b in enumerate(_FOLD_BOUNDS[:4])) + " ELSE 4 END"

STRATIFIED_FOLDS_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _TRAINING, _ELIGIBILITY) + f"""
, ranked AS (
  SELECT customer_id, cluster, responded,
         row_number() OVER (PARTITION BY cluster, responded ORDER BY customer_id) - 1 AS pos,
         count(*) OVER (PARTITION BY cluster, responded) AS m
  FROM trainable),
firsts AS (SELECT cluster, arg_min(responded, customer_id) AS first_class FROM trainable GROUP BY cluster),
first_sizes AS (
  SELECT t.cluster, count(*) AS first_m FROM trainable t JOIN firsts f
  ON t.cluster = f.cluster AND t.responded = f.first_class GROUP BY t.cluster),
with_o AS (
  SELECT r.*, CASE WHEN r.responded = f.first_class THEN 0 ELSE s.first_m END AS o
  FROM ranked r JOIN firsts f ON r.cluster = f.cluster JOIN first_sizes s ON r.cluster = s.cluster)
SELECT customer_id, cluster, responded, CAST({_FOLD_CASE} AS INTEGER) AS fold FROM with_o"""

_SCORE_TERMS = " + ".join(
    f"coefficients[list_position(feature_names, '{f}')] * "
    f"(l.{f} - means[list_position(feature_names, '{f}')]) / scales[list_position(feature_names, '{f}')]"
    for f in FEATURES
)
_SCORES = f"""scores AS (
  SELECT l.customer_id, l.cluster, 1.0 / (1.0 + exp(-(intercept + {_SCORE_TERMS}))) AS propensity_score
  FROM complete_labelled l JOIN segment_models m ON l.cluster = m.cluster)"""
_EDGES = """sorted AS (SELECT propensity_score AS v, row_number() OVER (ORDER BY propensity_score) - 1 AS i FROM scores),
n AS (SELECT count(*) AS n FROM scores),
ks AS (SELECT CAST(k AS INTEGER) AS k, (n - 1) * k / CAST(10 AS DOUBLE) AS p, n FROM range(1, 10) t(k), n WHERE n > 0),
edges AS (
  SELECT k, lo.v + (hi.v - lo.v) * (p - floor(p)) AS edge FROM ks
  JOIN sorted lo ON lo.i = floor(p) JOIN sorted hi ON hi.i = least(floor(p) + 1, n - 1)),
deciles AS (
  SELECT s.customer_id, s.cluster, s.propensity_score,
         CAST(1 + (SELECT count(*) FROM edges WHERE edge < s.propensity_score) AS INTEGER) AS decile
  FROM scores s)"""

SCORE_CUSTOMERS_TASK_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _SCORES, _EDGES) + (
    "SELECT * FROM deciles"
)

PROPENSITY_DECILE_EDGES_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _SCORES, _EDGES) + """
SELECT k, edge, (SELECT count(*) FROM scores WHERE propensity_score < edge) AS n_below FROM edges"""

TOP_DECILE_PREVIEW_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _SCORES, _EDGES) + (
    "SELECT * FROM deciles WHERE decile = 10 ORDER BY cluster, customer_id LIMIT 10"
)

CAMPAIGN_TARGET_LIST_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _SCORES, _EDGES) + (
    "SELECT customer_id, cluster, propensity_score FROM deciles WHERE decile = 10 ORDER BY cluster, customer_id"
)

PUBLISH_SCORES_TASK_SQL = SCORE_CUSTOMERS_TASK_SQL

_CENTRE_DIST = " + ".join(
    f"power(z.{f} - centre[list_position(feature_names, '{f}')], 2)" for f in FEATURES
)
_ASSIGN = f"""zs AS ({STANDARDIZE_FEATURES_SQL.replace("WITH ", "WITH ", 1)}),
dists AS (SELECT z.customer_id, c.cluster, {_CENTRE_DIST} AS sq FROM zs z, segment_centres c),
assigned AS (SELECT customer_id, arg_min(cluster, struct_pack(sq := sq, cl := cluster)) AS cluster,
                    sqrt(min(sq)) AS distance FROM dists GROUP BY customer_id)"""

ASSIGN_TO_CENTRES_SQL = _with(_ASSIGN) + "SELECT * FROM assigned"

ASSIGN_AND_SCORE_SQL = _with(
    _ASSIGN,
    _CUR,
    _FEATS,
    _COMPLETE,
    "complete_labelled AS (SELECT c.*, a.cluster FROM complete c JOIN assigned a ON c.customer_id = a.customer_id)",
    _SCORES,
    _EDGES,
) + "SELECT * FROM deciles"

UNSCORED_CUSTOMERS_SQL = _with(_CUR, _FEATS) + f"""
SELECT f.customer_id, l.cluster,
       CASE WHEN NOT ({_ALL_PRESENT}) THEN 'incomplete'
            WHEN l.cluster IS NULL THEN 'unlabelled'
            WHEN l.cluster = -1 THEN 'noise'
            WHEN m.cluster IS NULL THEN 'no_model' END AS reason
FROM feats f LEFT JOIN segment_labels l ON f.customer_id = l.customer_id
LEFT JOIN segment_models m ON l.cluster = m.cluster
WHERE NOT ({_ALL_PRESENT}) OR l.cluster IS NULL OR l.cluster = -1 OR m.cluster IS NULL"""

MODEL_AUC_BY_SEGMENT_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _TRAINING) + f"""
, complete_labelled_rows AS (SELECT * FROM training WHERE responded IS NOT NULL),
scored AS (
  SELECT l.cluster, l.responded, 1.0 / (1.0 + exp(-(intercept + {_SCORE_TERMS}))) AS s
  FROM complete_labelled_rows l JOIN segment_models m ON l.cluster = m.cluster),
per AS (SELECT cluster, s, sum(responded) AS pos, sum(1 - responded) AS neg FROM scored GROUP BY cluster, s),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY cluster ORDER BY s
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM per)
SELECT cluster, CAST(sum(pos + neg) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY cluster"""

_PAIR_DIST = " + ".join(f"power(a.{f} - b.{f}, 2)" for f in FEATURES)
_PAIRS = f"""pairs AS (
  SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, sqrt({_PAIR_DIST}) AS distance
  FROM zs a JOIN zs b ON a.customer_id < b.customer_id
  WHERE sqrt({_PAIR_DIST}) <= 0.8)"""

EPS_NEIGHBOUR_PAIRS_SQL = _with(f"zs AS ({STANDARDIZE_FEATURES_SQL})", _PAIRS) + "SELECT * FROM pairs"

DBSCAN_CORE_DEGREES_SQL = _with(f"zs AS ({STANDARDIZE_FEATURES_SQL})", _PAIRS) + """
, ends AS (SELECT customer_a AS customer_id FROM pairs UNION ALL SELECT customer_b FROM pairs),
deg AS (SELECT customer_id, count(*) AS k FROM ends GROUP BY customer_id)
SELECT z.customer_id, CAST(coalesce(d.k, 0) + 1 AS BIGINT) AS n_neighbours,
       coalesce(d.k, 0) + 1 >= 50 AS is_core
FROM zs z LEFT JOIN deg d ON z.customer_id = d.customer_id"""

_SQL_FIELD = '"[^"]*(?:""[^"]*)*"|[^,"]*'
_CSV_TYPES = {
    "customer_id": "BIGINT",
    "transaction_date": "TIMESTAMP",
    "amount": "DOUBLE",
    "channel": "VARCHAR",
    "product_type": "VARCHAR",
    "balance": "DOUBLE",
    "age": "BIGINT",
    "tenure_months": "BIGINT",
}


def _csv_cell(name: str) -> str:
    raw = f"CASE WHEN list_position(names, '{name}') > 0 THEN cells[list_position(names, '{name}')] END"
    unq = f"CASE WHEN starts_with({raw}, '\"') THEN replace(({raw})[2:-2], '\"\"', '\"') ELSE {raw} END"
    return f"CASE WHEN ({unq}) IN ('', 'NA', 'N/A', 'null', 'None', 'NaN') THEN NULL ELSE {unq} END"


def _csv_typed(name: str, kind: str) -> str:
    if kind == "VARCHAR":
        return f"c_{name}"
    if kind == "TIMESTAMP":
        return (
            f"CASE WHEN regexp_full_match(c_{name}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN TRY_CAST(replace(c_{name}, 'T', ' ') AS TIMESTAMP) END"
        )
    return f"TRY_CAST(c_{name} AS {kind})"


READ_TRANSACTIONS_CSV_SQL = f"""
WITH txt AS (
  SELECT upload_id, line_no, CASE WHEN suffix(line, chr(13)) THEN line[:-2] ELSE line END AS t
  FROM txn_csv_lines),
hdr AS (
  SELECT upload_id, min(line_no) AS header_no, arg_min(t, line_no) AS header FROM txt GROUP BY upload_id),
body AS (
  SELECT x.upload_id, x.line_no, x.t,
         list_transform(regexp_extract_all(',' || h.header, ',({_SQL_FIELD})', 1), lambda c: trim(c, '"')) AS names,
         regexp_extract_all(',' || x.t, ',({_SQL_FIELD})', 1) AS cells,
         regexp_full_match(x.t, '(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD}))*') AS quotes_ok
  FROM txt x JOIN hdr h ON x.upload_id = h.upload_id
  WHERE x.line_no <> h.header_no AND x.t <> '' AND x.t <> h.header),
cells AS (
  SELECT upload_id, line_no, quotes_ok, len(cells) = len(names) AS count_ok,
         {", ".join(f"{_csv_cell(n)} AS c_{n}" for n in _CSV_TYPES)}
  FROM body),
typed AS (
  SELECT *, {", ".join(f"{_csv_typed(n, k)} AS {n}" for n, k in _CSV_TYPES.items())} FROM cells)
SELECT upload_id, line_no, {", ".join(_CSV_TYPES)} FROM typed
WHERE quotes_ok AND count_ok AND {" AND ".join(f"NOT (c_{n} IS NOT NULL AND {n} IS NULL)" for n in _CSV_TYPES)}"""

# The streaming jobs converge to the batch results once the whole table has arrived.
STREAM_TRANSACTION_UPSERT_SQL = LATEST_TRANSACTIONS_SQL
STREAM_CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_SQL

CAMPAIGN_RESPONSE_SUMMARY_SQL = """
WITH once AS (SELECT DISTINCT ON (response_id) * FROM campaign_responses)
SELECT campaign_id, count(*) AS n_contacts, count(DISTINCT customer_id) AS n_customers,
       count(responded) AS n_known, count(*) FILTER (WHERE responded = 1) AS n_responded,
       CASE WHEN count(responded) > 0
            THEN (count(*) FILTER (WHERE responded = 1)) / count(responded) END AS response_rate,
       avg(CASE WHEN responded = 1
                THEN (epoch_us(responded_at) - epoch_us(contacted_at)) // 86400000000 END) AS avg_days_to_respond
FROM once GROUP BY campaign_id"""

DECILE_RESPONSE_LIFT_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _SCORES, _EDGES) + """
, outcomes AS (
  SELECT customer_id, max(responded) AS responded FROM campaign_responses
  WHERE customer_id IS NOT NULL AND responded IS NOT NULL GROUP BY customer_id),
joined AS (SELECT d.decile, o.responded FROM deciles d LEFT JOIN outcomes o ON d.customer_id = o.customer_id),
overall AS (SELECT (count(*) FILTER (WHERE responded = 1)) / count(responded) AS r FROM joined),
per AS (
  SELECT decile, count(*) AS n_scored, count(responded) AS n_known,
         count(*) FILTER (WHERE responded = 1) AS n_responded FROM joined GROUP BY decile)
SELECT decile, n_scored, n_known, n_responded,
       CASE WHEN n_known > 0 THEN n_responded / n_known END AS response_rate,
       CASE WHEN n_known > 0 THEN n_responded / n_known END / (SELECT r FROM overall) AS lift
FROM per"""

_ZL_STATS = f"stl AS (SELECT {_STATS_COLS} FROM complete_labelled)"
_ZL = f"zl AS (SELECT customer_id, cluster, {_Z_COLS} FROM complete_labelled, stl)"
_CEN_COLS = ", ".join(f"avg({f}) AS c_{f}" for f in FEATURES)
_CEN = f"cen AS (SELECT cluster, count(*) AS n_customers, {_CEN_COLS} FROM zl WHERE cluster <> -1 GROUP BY cluster)"
_SQ_TO_CEN = " + ".join(f"power(z.{f} - c.c_{f}, 2)" for f in FEATURES)
_CEN_DIST = " + ".join(f"power(a.c_{f} - b.c_{f}, 2)" for f in FEATURES)

SEGMENT_CENTROIDS_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _ZL_STATS, _ZL, _CEN) + f"""
SELECT c.cluster, c.n_customers, [{", ".join(f"c.c_{f}" for f in FEATURES)}] AS centroid,
       sum({_SQ_TO_CEN}) AS inertia
FROM cen c JOIN zl z ON z.cluster = c.cluster
GROUP BY c.cluster, c.n_customers, {", ".join(f"c.c_{f}" for f in FEATURES)}"""

DAVIES_BOULDIN_INDEX_SQL = _with(_CUR, _FEATS, _LABELLED, _COMPLETE_LABELLED, _ZL_STATS, _ZL, _CEN) + f"""
, spread AS (
  SELECT c.cluster, avg(sqrt({_SQ_TO_CEN})) AS s FROM cen c JOIN zl z ON z.cluster = c.cluster GROUP BY c.cluster),
cs AS (SELECT cen.*, spread.s FROM cen JOIN spread ON cen.cluster = spread.cluster),
worst AS (
  SELECT a.cluster, max(CASE WHEN sqrt({_CEN_DIST}) > 0 THEN (a.s + b.s) / sqrt({_CEN_DIST}) ELSE 0 END) AS r
  FROM cs a JOIN cs b ON a.cluster <> b.cluster GROUP BY a.cluster)
SELECT CASE WHEN (SELECT count(*) FROM cen) >= 2 AND (SELECT sum(n_customers) FROM cen) >= 2
            THEN (SELECT avg(r) FROM worst) END AS davies_bouldin,
       (SELECT count(*) FROM cen) AS n_clusters"""

_MEASURES = """count(transaction_date) AS frequency,
       coalesce(sum(amount), 0.0) AS monetary,
       avg(amount) AS avg_txn_amount,
       coalesce(stddev_samp(amount), 0.0) AS std_txn_amount,
       avg(CASE WHEN channel = 'digital' THEN 1.0 ELSE 0.0 END) AS digital_ratio,
       count(DISTINCT product_type) AS unique_products,
       avg(balance) AS avg_balance,
       arg_min(age, txn_id) FILTER (WHERE age IS NOT NULL) AS age,
       arg_min(tenure_months, txn_id) FILTER (WHERE tenure_months IS NOT NULL) AS tenure_months"""


def _as_known(times: str, at: str) -> str:
    """Rows of the table of times with the transactions current then, by looking for a later load."""
    return f"""known AS (
  SELECT * FROM {times} c JOIN (SELECT DISTINCT ON (txn_id, loaded_at) * FROM bank_txns) t
    ON t.loaded_at <= c.{at} AND t.transaction_date <= c.{at} AND t.transaction_date > c.{at} - INTERVAL 12 MONTH
  WHERE NOT EXISTS (SELECT 1 FROM bank_txns l WHERE l.txn_id = t.txn_id AND l.loaded_at > t.loaded_at AND l.loaded_at <= c.{at}))"""


CONTACT_TIME_TRAINING_SET_SQL = _with(
    """contacts AS (
  SELECT DISTINCT ON (response_id) response_id, customer_id AS contacted, campaign_id, contacted_at, responded
  FROM campaign_responses WHERE customer_id IS NOT NULL AND responded IS NOT NULL)""",
    _as_known("contacts", "contacted_at").replace("\n  WHERE", " AND t.customer_id = c.contacted\n  WHERE"),
) + f"""
SELECT response_id, contacted AS customer_id, campaign_id, contacted_at,
       CAST((epoch_us(contacted_at) - epoch_us(max(transaction_date))) // 86400000000 AS BIGINT) AS recency,
       {_MEASURES}, responded
FROM known GROUP BY response_id, contacted, campaign_id, contacted_at, responded"""

BACKFILL_SEGMENT_RUNS_SQL = _with(
    """ends AS (SELECT min(assigned_at) AS a, max(assigned_at) AS b FROM segment_runs)""",
    """due AS (
  SELECT unnest(generate_series(date_trunc('week', a) + INTERVAL 6 HOUR, b, INTERVAL 7 DAY)) AS assigned_at FROM ends)""",
    """missed AS (
  SELECT * FROM due WHERE assigned_at >= (SELECT a FROM ends) AND NOT EXISTS (
    SELECT 1 FROM segment_runs r WHERE r.assigned_at >= due.assigned_at AND r.assigned_at < due.assigned_at + INTERVAL 7 DAY))""",
    _as_known("missed", "assigned_at"),
    f"""feats AS (
  SELECT assigned_at, customer_id, max(transaction_date) AS latest, {_MEASURES} FROM known GROUP BY assigned_at, customer_id)""",
    f"""complete AS (
  SELECT * FROM (SELECT * EXCLUDE latest,
           (epoch_us(max(latest) OVER (PARTITION BY assigned_at)) - epoch_us(latest)) // 86400000000 AS recency FROM feats)
  WHERE customer_id IS NOT NULL AND {_ALL_PRESENT})""",
    f"st AS (SELECT assigned_at AS st_at, {_STATS_COLS} FROM complete GROUP BY assigned_at)",
    f"z AS (SELECT assigned_at, customer_id, {_Z_COLS} FROM complete JOIN st ON assigned_at = st_at)",
    f"""apart AS (
  SELECT assigned_at, customer_id, cluster,
         {" + ".join(f"({f} - centre[list_position(feature_names, '{f}')]) ** 2" for f in FEATURES)} AS d FROM z, segment_centres)""",
) + "SELECT assigned_at, customer_id, arg_min(cluster, (d, cluster)) AS cluster FROM apart GROUP BY assigned_at, customer_id"

_EIGHT = "customer_id, transaction_date, amount, channel, product_type, balance, age, tenure_months"
INGEST_BRANCH_FILES_SQL = _with(
    _CUR,
    f"files AS ({READ_TRANSACTIONS_CSV_SQL})",
    f"""both_sources AS (
  SELECT {_EIGHT}, (0, txn_id, 0) AS txn_id FROM cur UNION ALL SELECT {_EIGHT}, (1, upload_id, line_no) FROM files)""",
    _FEATS.replace("FROM cur", "FROM both_sources"),
) + "SELECT * FROM feats"
