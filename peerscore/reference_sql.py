"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one query over views named users, merchants, payments and
injected_cases, written the plain way (windows over whole groups, one global
ORDER BY) with no concern for scale. The tests run them in DuckDB and compare
with the Spark jobs. Rounding that must be halves-away-from-zero goes through
the shortest decimal text of the double, which is what Spark's ``round`` does.
"""

from __future__ import annotations


def _r(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding of a double, as a double."""
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {digits})::DOUBLE"


ANCHOR = "anchor AS (SELECT CAST(max(tx_timestamp) AS DATE) AS anchor_date FROM payments)"

LOOKBACK = (
    "lookback AS (SELECT p.* FROM payments p, anchor a "
    "WHERE CAST(p.tx_timestamp AS DATE) >= a.anchor_date - 90)"
)

ENRICHED = """enriched AS (
  SELECT p.tx_id, p.user_id, p.merchant_id, p.tx_timestamp, p.amount, p.channel, p.status,
         u.city AS user_city, u.segment AS user_segment, u.risk_profile,
         m.category, m.city AS merchant_city, m.merchant_size,
         CAST(hour(p.tx_timestamp) AS INTEGER) AS tx_hour,
         CAST(CASE WHEN hour(p.tx_timestamp) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS INTEGER) AS is_night,
         CAST(CASE WHEN u.city IS NOT NULL AND m.city IS NOT NULL AND u.city <> m.city THEN 1 ELSE 0 END AS INTEGER)
           AS is_out_of_home_city
  FROM lookback p
  JOIN users u ON p.user_id = u.user_id
  JOIN merchants m ON p.merchant_id = m.merchant_id
)"""

MERCHANT_PROFILE_CTE = """mp AS (
  SELECT merchant_id, max(category) AS category, max(merchant_city) AS city,
         CAST(count(*) AS BIGINT) AS tx_count,
         coalesce(sum(CASE WHEN status = 'approved' THEN amount END), 0) AS turnover_dec,
         CAST(coalesce(sum(CASE WHEN status = 'approved' THEN amount END), 0) AS DOUBLE) AS turnover,
         CAST(sum(CASE WHEN status = 'approved' THEN amount END) AS DOUBLE)
           / nullif(count(CASE WHEN status = 'approved' THEN amount END), 0) AS avg_ticket,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
         CAST(sum(is_night) AS DOUBLE) / count(*) AS night_tx_share,
         CAST(sum(is_out_of_home_city) AS DOUBLE) / count(*) AS out_of_home_city_share,
         CAST(sum(CASE WHEN status = 'declined' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS declined_share
  FROM enriched GROUP BY merchant_id
)"""

MERCHANT_PEERS_CTE = """mw AS (
  SELECT mp.*,
    CAST(count(*) OVER (PARTITION BY category, city) AS BIGINT) AS cc_n,
    CAST(count(*) OVER (PARTITION BY category) AS BIGINT) AS c_n,
    CAST(sum(turnover_dec) OVER (PARTITION BY category, city) - turnover_dec AS DOUBLE)
      / nullif(count(*) OVER (PARTITION BY category, city) - 1, 0) AS cc_turnover,
    CAST(sum(tx_count) OVER (PARTITION BY category, city) - tx_count AS DOUBLE)
      / nullif(count(*) OVER (PARTITION BY category, city) - 1, 0) AS cc_tx_count,
    (sum(avg_ticket) OVER (PARTITION BY category, city) - avg_ticket)
      / nullif(count(*) OVER (PARTITION BY category, city) - 1, 0) AS cc_ticket,
    CAST(sum(turnover_dec) OVER (PARTITION BY category) - turnover_dec AS DOUBLE)
      / nullif(count(*) OVER (PARTITION BY category) - 1, 0) AS c_turnover,
    CAST(sum(tx_count) OVER (PARTITION BY category) - tx_count AS DOUBLE)
      / nullif(count(*) OVER (PARTITION BY category) - 1, 0) AS c_tx_count,
    (sum(avg_ticket) OVER (PARTITION BY category) - avg_ticket)
      / nullif(count(*) OVER (PARTITION BY category) - 1, 0) AS c_ticket,
    CAST(rank() OVER (PARTITION BY category, city ORDER BY turnover_dec DESC) AS BIGINT)
      AS turnover_rank_in_category_city,
    CAST(rank() OVER (PARTITION BY category ORDER BY turnover_dec DESC) AS BIGINT) AS turnover_rank_in_category
  FROM mp
),
mf AS (
  SELECT mw.*,
    CASE WHEN cc_n >= 4 THEN 'category_city_excluding_self' ELSE 'category_excluding_self' END AS peer_group_level,
    CAST(CASE WHEN cc_n >= 4 THEN cc_n ELSE c_n END - 1 AS BIGINT) AS peer_group_size,
    CASE WHEN cc_n >= 4 THEN cc_turnover ELSE c_turnover END AS peer_avg_turnover,
    CASE WHEN cc_n >= 4 THEN cc_tx_count ELSE c_tx_count END AS peer_avg_tx_count,
    CASE WHEN cc_n >= 4 THEN cc_ticket ELSE c_ticket END AS peer_avg_ticket
  FROM mw
),
mr AS (
  SELECT mf.*,
    coalesce(turnover / nullif(peer_avg_turnover, 0), 0) AS turnover_peer_ratio,
    coalesce(tx_count / nullif(peer_avg_tx_count, 0), 0) AS tx_count_peer_ratio,
    coalesce(avg_ticket / nullif(peer_avg_ticket, 0), 0) AS avg_ticket_peer_ratio
  FROM mf
)"""

MERCHANT_METRICS_CTE = f"""mm AS (
  SELECT merchant_id, category, city, peer_group_level, peer_group_size, tx_count,
    {_r('turnover', 2)} AS turnover, {_r('avg_ticket', 2)} AS avg_ticket, unique_users,
    {_r('night_tx_share', 4)} AS night_tx_share,
    {_r('out_of_home_city_share', 4)} AS out_of_home_city_share,
    {_r('declined_share', 4)} AS declined_share,
    {_r('peer_avg_turnover', 2)} AS peer_avg_turnover,
    {_r('peer_avg_tx_count', 2)} AS peer_avg_tx_count,
    {_r('peer_avg_ticket', 2)} AS peer_avg_ticket,
    {_r('turnover_peer_ratio', 4)} AS turnover_peer_ratio,
    {_r('tx_count_peer_ratio', 4)} AS tx_count_peer_ratio,
    {_r('avg_ticket_peer_ratio', 4)} AS avg_ticket_peer_ratio,
    turnover_rank_in_category_city, turnover_rank_in_category
  FROM mr
)"""


def _clip(expr: str) -> str:
    return f"least(greatest({expr}, 0.0), 1.0)"


MERCHANT_SCORES_CTE = f"""ms0 AS (
  SELECT mm.*,
    CAST(CASE WHEN turnover_peer_ratio >= 3.0 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_turnover_vs_peer,
    CAST(CASE WHEN avg_ticket_peer_ratio >= 1.7 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_avg_ticket_vs_peer,
    CAST(CASE WHEN tx_count_peer_ratio >= 2.2 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_tx_count_vs_peer,
    CAST(CASE WHEN night_tx_share >= 0.25 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_night_share,
    CAST(CASE WHEN declined_share >= 0.08 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_declined_share,
    round_even(100.0 * (
        0.35 * {_clip('(coalesce(turnover_peer_ratio, 0.0) - 1.0) / 3.0')}
      + 0.20 * {_clip('(coalesce(avg_ticket_peer_ratio, 0.0) - 1.0) / 2.0')}
      + 0.20 * {_clip('(coalesce(tx_count_peer_ratio, 0.0) - 1.0) / 2.5')}
      + 0.15 * {_clip('coalesce(night_tx_share, 0.0) / 0.40')}
      + 0.10 * {_clip('coalesce(declined_share, 0.0) / 0.10')}
    ) * 10.0, 0) / 10.0 AS risk_score
  FROM mm
),
ms AS (
  SELECT ms0.*,
    CASE WHEN risk_score >= 65 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS risk_level,
    coalesce(nullif(concat_ws('; ',
      CASE WHEN flag_high_turnover_vs_peer = 1 THEN 'turnover is much higher than category-city peers' END,
      CASE WHEN flag_high_avg_ticket_vs_peer = 1 THEN 'average ticket is unusually high' END,
      CASE WHEN flag_high_tx_count_vs_peer = 1 THEN 'transaction count is unusually high' END,
      CASE WHEN flag_high_night_share = 1 THEN 'high share of night transactions' END,
      CASE WHEN flag_high_declined_share = 1 THEN 'high declined transaction share' END), ''),
      'no strong risk signal') AS risk_reasons,
    CAST(row_number() OVER (ORDER BY risk_score DESC, merchant_id) AS BIGINT) AS queue_rank
  FROM ms0
)"""

USER_PROFILE_CTE = """ud AS (
  SELECT user_id, CAST(tx_timestamp AS DATE) AS tx_date, CAST(count(*) AS BIGINT) AS daily_tx_count,
         coalesce(sum(CASE WHEN status = 'approved' THEN amount END), 0) AS daily_amount
  FROM enriched GROUP BY user_id, CAST(tx_timestamp AS DATE)
),
upk AS (
  SELECT user_id, max(daily_tx_count) AS max_daily_tx_count, max(daily_amount) AS max_daily_amount
  FROM ud GROUP BY user_id
),
up0 AS (
  SELECT user_id, max(user_segment) AS segment, max(user_city) AS city, max(risk_profile) AS risk_profile,
         CAST(count(*) AS BIGINT) AS tx_count,
         CAST(count(DISTINCT merchant_id) AS BIGINT) AS distinct_merchants,
         CAST(count(DISTINCT CAST(tx_timestamp AS DATE)) AS BIGINT) AS active_days,
         coalesce(sum(CASE WHEN status = 'approved' THEN amount END), 0) AS total_amount_dec,
         CAST(sum(CASE WHEN status = 'approved' THEN amount END) AS DOUBLE)
           / nullif(count(CASE WHEN status = 'approved' THEN amount END), 0) AS avg_ticket,
         CAST(sum(is_night) AS DOUBLE) / count(*) AS night_tx_share,
         CAST(sum(is_out_of_home_city) AS DOUBLE) / count(*) AS out_of_home_city_share,
         CAST(sum(CASE WHEN status = 'declined' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS declined_share
  FROM enriched GROUP BY user_id
),
up AS (
  SELECT up0.*, CAST(up0.total_amount_dec AS DOUBLE) AS total_amount,
         upk.max_daily_tx_count, CAST(upk.max_daily_amount AS DOUBLE) AS max_daily_amount
  FROM up0 LEFT JOIN upk USING (user_id)
)"""

USER_PEERS_CTE = """uw AS (
  SELECT up.*,
    CAST(count(*) OVER (PARTITION BY segment, city) AS BIGINT) AS peer_group_members,
    CAST(sum(total_amount_dec) OVER (PARTITION BY segment, city) AS DOUBLE)
      / count(*) OVER (PARTITION BY segment, city) AS peer_avg_total_amount,
    CAST(sum(tx_count) OVER (PARTITION BY segment, city) AS DOUBLE)
      / count(*) OVER (PARTITION BY segment, city) AS peer_avg_tx_count,
    sum(avg_ticket) OVER (PARTITION BY segment, city)
      / nullif(count(avg_ticket) OVER (PARTITION BY segment, city), 0) AS peer_avg_ticket,
    CAST(rank() OVER (PARTITION BY segment, city ORDER BY total_amount_dec DESC) AS BIGINT)
      AS amount_rank_in_peer_group
  FROM up
),
ur AS (
  SELECT uw.*,
    coalesce(total_amount / nullif(peer_avg_total_amount, 0), 0) AS total_amount_peer_ratio,
    coalesce(tx_count / nullif(peer_avg_tx_count, 0), 0) AS tx_count_peer_ratio,
    coalesce(avg_ticket / nullif(peer_avg_ticket, 0), 0) AS avg_ticket_peer_ratio
  FROM uw
)"""

USER_METRICS_CTE = f"""um AS (
  SELECT user_id, segment, city, risk_profile, tx_count, distinct_merchants, active_days,
    {_r('total_amount', 2)} AS total_amount, {_r('avg_ticket', 2)} AS avg_ticket,
    {_r('night_tx_share', 4)} AS night_tx_share,
    {_r('out_of_home_city_share', 4)} AS out_of_home_city_share,
    {_r('declined_share', 4)} AS declined_share,
    max_daily_tx_count, {_r('max_daily_amount', 2)} AS max_daily_amount,
    {_r('peer_avg_total_amount', 2)} AS peer_avg_total_amount,
    {_r('peer_avg_tx_count', 2)} AS peer_avg_tx_count,
    {_r('peer_avg_ticket', 2)} AS peer_avg_ticket,
    {_r('total_amount_peer_ratio', 4)} AS total_amount_peer_ratio,
    {_r('tx_count_peer_ratio', 4)} AS tx_count_peer_ratio,
    {_r('avg_ticket_peer_ratio', 4)} AS avg_ticket_peer_ratio,
    amount_rank_in_peer_group
  FROM ur
)"""

USER_SCORES_CTE = f"""us0 AS (
  SELECT um.*,
    CAST(CASE WHEN total_amount_peer_ratio >= 3 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_amount_vs_peer,
    CAST(CASE WHEN tx_count_peer_ratio >= 3 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_tx_count_vs_peer,
    CAST(CASE WHEN max_daily_tx_count >= 25 THEN 1 ELSE 0 END AS INTEGER) AS flag_burst_activity,
    CAST(CASE WHEN night_tx_share >= 0.30 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_night_share,
    CAST(CASE WHEN distinct_merchants >= 25 THEN 1 ELSE 0 END AS INTEGER) AS flag_many_merchants,
    CAST(CASE WHEN declined_share >= 0.10 THEN 1 ELSE 0 END AS INTEGER) AS flag_high_declined_share,
    round_even(100.0 * (
        0.25 * {_clip('(coalesce(total_amount_peer_ratio, 0.0) - 1.0) / 4.0')}
      + 0.20 * {_clip('(coalesce(tx_count_peer_ratio, 0.0) - 1.0) / 4.0')}
      + 0.20 * {_clip('coalesce(CAST(max_daily_tx_count AS DOUBLE), 0.0) / 30.0')}
      + 0.15 * {_clip('coalesce(night_tx_share, 0.0) / 0.45')}
      + 0.10 * {_clip('coalesce(CAST(distinct_merchants AS DOUBLE), 0.0) / 35.0')}
      + 0.10 * {_clip('coalesce(declined_share, 0.0) / 0.20')}
    ) * 10.0, 0) / 10.0 AS risk_score
  FROM um
),
us AS (
  SELECT us0.*,
    CASE WHEN risk_score >= 70 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS risk_level,
    coalesce(nullif(concat_ws('; ',
      CASE WHEN flag_high_amount_vs_peer = 1 THEN 'total amount is much higher than segment-city peers' END,
      CASE WHEN flag_high_tx_count_vs_peer = 1 THEN 'transaction count is unusually high' END,
      CASE WHEN flag_burst_activity = 1 THEN 'burst-like daily activity' END,
      CASE WHEN flag_high_night_share = 1 THEN 'high share of night transactions' END,
      CASE WHEN flag_many_merchants = 1 THEN 'transactions across many merchants' END,
      CASE WHEN flag_high_declined_share = 1 THEN 'high declined transaction share' END), ''),
      'no strong risk signal') AS risk_reasons,
    CAST(row_number() OVER (ORDER BY risk_score DESC, user_id) AS BIGINT) AS queue_rank
  FROM us0
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (ANCHOR, LOOKBACK, ENRICHED)
MERCHANT = (*BASE, MERCHANT_PROFILE_CTE, MERCHANT_PEERS_CTE, MERCHANT_METRICS_CTE, MERCHANT_SCORES_CTE)
USER = (*BASE, USER_PROFILE_CTE, USER_PEERS_CTE, USER_METRICS_CTE, USER_SCORES_CTE)
BOTH = (*MERCHANT, *USER[3:])

MERCHANT_METRIC_COLS = (
    "merchant_id, category, city, peer_group_level, peer_group_size, tx_count, turnover, avg_ticket, "
    "unique_users, night_tx_share, out_of_home_city_share, declined_share, peer_avg_turnover, "
    "peer_avg_tx_count, peer_avg_ticket, turnover_peer_ratio, tx_count_peer_ratio, avg_ticket_peer_ratio, "
    "turnover_rank_in_category_city, turnover_rank_in_category"
)
MERCHANT_SCORE_COLS = (
    MERCHANT_METRIC_COLS + ", flag_high_turnover_vs_peer, flag_high_avg_ticket_vs_peer, "
    "flag_high_tx_count_vs_peer, flag_high_night_share, flag_high_declined_share, risk_score, risk_level, "
    "risk_reasons, queue_rank"
)
USER_METRIC_COLS = (
    "user_id, segment, city, risk_profile, tx_count, distinct_merchants, active_days, total_amount, avg_ticket, "
    "night_tx_share, out_of_home_city_share, declined_share, max_daily_tx_count, max_daily_amount, "
    "peer_avg_total_amount, peer_avg_tx_count, peer_avg_ticket, total_amount_peer_ratio, tx_count_peer_ratio, "
    "avg_ticket_peer_ratio, amount_rank_in_peer_group"
)
USER_SCORE_COLS = (
    USER_METRIC_COLS + ", flag_high_amount_vs_peer, flag_high_tx_count_vs_peer, flag_burst_activity, "
    "flag_high_night_share, flag_many_merchants, flag_high_declined_share, risk_score, risk_level, "
    "risk_reasons, queue_rank"
)

ANCHOR_DATE = _with(ANCHOR) + "SELECT anchor_date, anchor_date - 90 AS window_start FROM anchor"

LOOKBACK_FILTER = _with(ANCHOR, LOOKBACK) + "SELECT * FROM lookback"

NIGHT_FLAG = """SELECT tx_id, tx_timestamp, CAST(hour(tx_timestamp) AS INTEGER) AS tx_hour,
  CAST(CASE WHEN hour(tx_timestamp) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS INTEGER) AS is_night
FROM payments"""

OUT_OF_HOME_FLAG = """SELECT p.tx_id, u.city AS user_city, m.city AS merchant_city,
  CAST(CASE WHEN u.city IS NOT NULL AND m.city IS NOT NULL AND u.city <> m.city THEN 1 ELSE 0 END AS INTEGER)
    AS is_out_of_home_city
FROM payments p JOIN users u ON p.user_id = u.user_id JOIN merchants m ON p.merchant_id = m.merchant_id"""

APPROVED_FILTER = "SELECT * FROM payments WHERE status = 'approved'"

ENRICHED_TRANSACTIONS = _with(*BASE) + "SELECT * FROM enriched"

MERCHANT_PROFILE = _with(*BASE, MERCHANT_PROFILE_CTE) + (
    "SELECT merchant_id, category, city, tx_count, turnover, avg_ticket, unique_users, night_tx_share, "
    "out_of_home_city_share, declined_share FROM mp"
)

USER_DAILY_ACTIVITY = _with(*BASE, USER_PROFILE_CTE) + (
    "SELECT user_id, tx_date, daily_tx_count, CAST(daily_amount AS DOUBLE) AS daily_amount FROM ud"
)

USER_DAILY_PEAKS = _with(*BASE, USER_PROFILE_CTE) + (
    "SELECT user_id, max_daily_tx_count, CAST(max_daily_amount AS DOUBLE) AS max_daily_amount FROM upk"
)

USER_PROFILE = _with(*BASE, USER_PROFILE_CTE) + (
    "SELECT user_id, segment, city, risk_profile, tx_count, distinct_merchants, active_days, total_amount, "
    "avg_ticket, night_tx_share, out_of_home_city_share, declined_share, max_daily_tx_count, "
    "max_daily_amount FROM up"
)

MERCHANT_PEER_MEANS = _with(*BASE, MERCHANT_PROFILE_CTE, MERCHANT_PEERS_CTE) + (
    "SELECT merchant_id, cc_n AS category_city_group_size, c_n AS category_group_size, "
    "cc_turnover AS category_city_peer_avg_turnover, cc_tx_count AS category_city_peer_avg_tx_count, "
    "cc_ticket AS category_city_peer_avg_ticket, c_turnover AS category_peer_avg_turnover, "
    "c_tx_count AS category_peer_avg_tx_count, c_ticket AS category_peer_avg_ticket FROM mw"
)

MERCHANT_PEER_FALLBACK = _with(*BASE, MERCHANT_PROFILE_CTE, MERCHANT_PEERS_CTE) + (
    "SELECT merchant_id, peer_group_level, peer_group_size, peer_avg_turnover, peer_avg_tx_count, "
    "peer_avg_ticket, turnover_peer_ratio, tx_count_peer_ratio, avg_ticket_peer_ratio FROM mr"
)

MERCHANT_PEER_RANK = _with(*BASE, MERCHANT_PROFILE_CTE, MERCHANT_PEERS_CTE) + (
    "SELECT merchant_id, turnover, turnover_rank_in_category_city, turnover_rank_in_category FROM mw"
)

USER_PEER_MEANS = _with(*BASE, USER_PROFILE_CTE, USER_PEERS_CTE) + (
    "SELECT user_id, peer_group_members, peer_avg_total_amount, peer_avg_tx_count, peer_avg_ticket, "
    "total_amount_peer_ratio, tx_count_peer_ratio, avg_ticket_peer_ratio FROM ur"
)

USER_PEER_RANK = _with(*BASE, USER_PROFILE_CTE, USER_PEERS_CTE) + (
    "SELECT user_id, total_amount, amount_rank_in_peer_group FROM uw"
)

PEER_GROUP_SIZES = _with(*BASE, MERCHANT_PROFILE_CTE, USER_PROFILE_CTE) + """
SELECT 'category_city' AS level, category AS key1, city AS key2, CAST(count(*) AS BIGINT) AS members,
       CAST(CASE WHEN count(*) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS narrow_used
FROM mp GROUP BY category, city
UNION ALL
SELECT 'category', category, CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), CAST(NULL AS INTEGER)
FROM mp GROUP BY category
UNION ALL
SELECT 'segment_city', segment, city, CAST(count(*) AS BIGINT), CAST(NULL AS INTEGER)
FROM up GROUP BY segment, city"""

MERCHANT_RISK_METRICS = _with(*BASE, MERCHANT_PROFILE_CTE, MERCHANT_PEERS_CTE, MERCHANT_METRICS_CTE) + (
    f"SELECT {MERCHANT_METRIC_COLS} FROM mm"
)

USER_BEHAVIOR_METRICS = _with(*BASE, USER_PROFILE_CTE, USER_PEERS_CTE, USER_METRICS_CTE) + (
    f"SELECT {USER_METRIC_COLS} FROM um"
)

MERCHANT_RISK_SCORES = _with(*MERCHANT) + f"SELECT {MERCHANT_SCORE_COLS} FROM ms"
USER_RISK_SCORES = _with(*USER) + f"SELECT {USER_SCORE_COLS} FROM us"
TOP_MERCHANTS = _with(*MERCHANT) + f"SELECT {MERCHANT_SCORE_COLS} FROM ms WHERE queue_rank <= 20"
TOP_USERS = _with(*USER) + f"SELECT {USER_SCORE_COLS} FROM us WHERE queue_rank <= 20"

MERCHANT_REVIEW_VIEW = _with(*MERCHANT) + (
    "SELECT merchant_id, category, city, risk_score, risk_level, turnover_peer_ratio, avg_ticket_peer_ratio, "
    "night_tx_share, risk_reasons, queue_rank FROM ms WHERE queue_rank <= 10"
)
USER_REVIEW_VIEW = _with(*USER) + (
    "SELECT user_id, segment, city, risk_score, risk_level, total_amount_peer_ratio, tx_count_peer_ratio, "
    "max_daily_tx_count, risk_reasons, queue_rank FROM us WHERE queue_rank <= 10"
)
TOP_MERCHANT_LABELS = _with(*MERCHANT) + (
    "SELECT queue_rank, merchant_id, risk_score, merchant_id || chr(10) || category AS label "
    "FROM ms WHERE queue_rank <= 15"
)

QUEUE_POSITION = _with(*BOTH) + """
SELECT 'merchant' AS object_type, merchant_id AS object_id, queue_rank, risk_score, risk_level, risk_reasons FROM ms
UNION ALL
SELECT 'user', user_id, queue_rank, risk_score, risk_level, risk_reasons FROM us"""

RISK_LEVEL_COUNTS = _with(*BOTH) + """,
levels AS (SELECT * FROM (VALUES ('low'), ('medium'), ('high')) t(value)),
peer_levels AS (SELECT * FROM (VALUES ('category_city_excluding_self'), ('category_excluding_self')) t(value))
SELECT 'risk_level' AS dimension, 'merchant' AS object_type, l.value,
       CAST((SELECT count(*) FROM ms WHERE ms.risk_level = l.value) AS BIGINT) AS entities FROM levels l
UNION ALL
SELECT 'risk_level', 'user', l.value, CAST((SELECT count(*) FROM us WHERE us.risk_level = l.value) AS BIGINT)
FROM levels l
UNION ALL
SELECT 'peer_group_level', 'merchant', l.value,
       CAST((SELECT count(*) FROM ms WHERE ms.peer_group_level = l.value) AS BIGINT) FROM peer_levels l"""

LABEL_IDS = "SELECT DISTINCT object_type, object_id FROM injected_cases"

INJECTED_CASE_RANKS = _with(*BOTH) + """,
labels AS (SELECT DISTINCT object_type, object_id FROM injected_cases)
SELECT 'merchant' AS object_type, l.object_id, ms.queue_rank AS rank, ms.risk_score, ms.risk_level, ms.risk_reasons
FROM labels l JOIN ms ON l.object_type = 'merchant' AND l.object_id = ms.merchant_id
UNION ALL
SELECT 'user', l.object_id, us.queue_rank, us.risk_score, us.risk_level, us.risk_reasons
FROM labels l JOIN us ON l.object_type = 'user' AND l.object_id = us.user_id"""

INJECTED_CASE_RECALL = _with(*BOTH) + """,
labels AS (SELECT DISTINCT object_type, object_id FROM injected_cases),
ns AS (SELECT * FROM (VALUES (5), (10), (20)) t(top_n)),
types AS (SELECT * FROM (VALUES ('merchant'), ('user')) t(object_type)),
ranked AS (
  SELECT 'merchant' AS object_type, merchant_id AS object_id, queue_rank FROM ms
  UNION ALL SELECT 'user', user_id, queue_rank FROM us
),
totals AS (
  SELECT t.object_type, CAST(count(l.object_id) AS BIGINT) AS total
  FROM types t LEFT JOIN labels l ON l.object_type = t.object_type GROUP BY t.object_type
),
found AS (
  SELECT l.object_type, l.object_id, r.queue_rank
  FROM labels l JOIN ranked r ON l.object_type = r.object_type AND l.object_id = r.object_id
)
SELECT t.object_type, CAST(n.top_n AS BIGINT) AS top_n, t.total AS injected_cases_total,
  CAST(count(f.object_id) AS BIGINT) AS injected_cases_found,
  CASE WHEN t.total > 0 THEN round(count(f.object_id) / t.total, 4) END AS recall_at_n,
  coalesce(string_agg(f.object_id, ', ' ORDER BY f.object_id), '') AS found_object_ids
FROM totals t CROSS JOIN ns n
LEFT JOIN found f ON f.object_type = t.object_type AND f.queue_rank <= n.top_n
GROUP BY t.object_type, n.top_n, t.total"""


def _dup(table: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows, "
        f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows"
    )


RAW_TABLE_NAMES = ("users", "merchants", "payments", "injected_cases")

DUPLICATE_ROWS = (
    "SELECT \"table\", rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM ("
    + " UNION ALL ".join(_dup(t) for t in RAW_TABLE_NAMES)
    + ")"
)

MISSING_VALUES = """SELECT table_name AS "table", column_name AS "column",
  CAST(count(*) FILTER (WHERE value_is_null) AS BIGINT) AS missing
FROM (
  SELECT 'users' AS table_name, unnest(['user_id','signup_date','age','city','segment','risk_profile']) AS column_name,
         unnest([user_id IS NULL, signup_date IS NULL, age IS NULL, city IS NULL, segment IS NULL,
                 risk_profile IS NULL]) AS value_is_null FROM users
  UNION ALL
  SELECT 'merchants', unnest(['merchant_id','category','mcc','city','registration_date','merchant_size','base_amount']),
         unnest([merchant_id IS NULL, category IS NULL, mcc IS NULL, city IS NULL, registration_date IS NULL,
                 merchant_size IS NULL, base_amount IS NULL]) FROM merchants
  UNION ALL
  SELECT 'payments', unnest(['tx_id','user_id','merchant_id','tx_timestamp','amount','channel','status','device_id',
                             'injected_scenario']),
         unnest([tx_id IS NULL, user_id IS NULL, merchant_id IS NULL, tx_timestamp IS NULL, amount IS NULL,
                 channel IS NULL, status IS NULL, device_id IS NULL, injected_scenario IS NULL]) FROM payments
  UNION ALL
  SELECT 'injected_cases', unnest(['object_type','object_id','scenario']),
         unnest([object_type IS NULL, object_id IS NULL, scenario IS NULL]) FROM injected_cases
) GROUP BY table_name, column_name"""

DATA_QUALITY_SUMMARY = f"""WITH d AS ({DUPLICATE_ROWS}), m AS ({MISSING_VALUES}),
w AS (SELECT * FROM (VALUES ('users', 6), ('merchants', 7), ('payments', 9), ('injected_cases', 3)) t("table", columns))
SELECT d."table", d.rows, CAST(w.columns AS BIGINT) AS columns, d.duplicate_rows,
       CAST((SELECT sum(missing) FROM m WHERE m."table" = d."table") AS BIGINT) AS missing_values_total
FROM d JOIN w ON d."table" = w."table\""""

DAILY_TURNOVER = """SELECT CAST(tx_timestamp AS DATE) AS tx_date, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS turnover
FROM payments WHERE status = 'approved' AND tx_timestamp IS NOT NULL GROUP BY CAST(tx_timestamp AS DATE)"""

_APPROVED_AMOUNTS = "amounts AS (SELECT CAST(amount AS DOUBLE) AS x FROM payments WHERE status = 'approved' AND amount IS NOT NULL)"

AMOUNT_QUANTILE = f"""WITH {_APPROVED_AMOUNTS}
SELECT CAST(count(*) AS BIGINT) AS approved_amounts, quantile_cont(x, 0.99) AS amount_p99 FROM amounts"""

QUANTILE_TRIM = f"""WITH {_APPROVED_AMOUNTS}, cut AS (SELECT quantile_cont(x, 0.99) AS p99 FROM amounts)
SELECT p.* FROM payments p, cut WHERE p.status = 'approved' AND p.amount IS NOT NULL AND CAST(p.amount AS DOUBLE) <= cut.p99"""


def _histogram(values_cte: str, bins: int, count_name: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    join_on = f"v.{group} = s.{group}" if group else "TRUE"
    grid_join = f"g.{group} = c.{group} AND " if group else ""
    return f"""WITH {values_cte},
s0 AS (SELECT {g}min(x) AS lo0, max(x) AS hi0 FROM vals GROUP BY ALL),
s AS (SELECT {g}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
st AS (SELECT s.*, (hi - lo) / {bins}.0 AS step FROM s),
b AS (
  SELECT {'v.' + group + ', ' if group else ''}v.x, st.lo, st.hi, st.step,
    CAST(least(floor((v.x - st.lo) * ({bins}.0 / (st.hi - st.lo))), {bins - 1}) AS INTEGER) AS j0
  FROM vals v JOIN st ON {join_on.replace('s.', 'st.')}
),
b2 AS (
  SELECT *,
    CASE WHEN x < (CASE WHEN j0 >= {bins} THEN hi ELSE j0 * step + lo END) THEN j0 - 1
         WHEN x >= (CASE WHEN j0 + 1 >= {bins} THEN hi ELSE (j0 + 1) * step + lo END) AND j0 <> {bins - 1} THEN j0 + 1
         ELSE j0 END AS j
  FROM b
),
c AS (SELECT {g}j + 1 AS bin, count(*) AS n FROM b2 GROUP BY ALL),
g AS (
  SELECT {'st.' + group + ', ' if group else ''}CAST(r.bin AS INTEGER) AS bin,
    CASE WHEN r.bin - 1 >= {bins} THEN st.hi ELSE (r.bin - 1) * st.step + st.lo END AS bin_start,
    CASE WHEN r.bin >= {bins} THEN st.hi ELSE r.bin * st.step + st.lo END AS bin_end
  FROM st, (SELECT unnest(range(1, {bins + 1})) AS bin) r
)
SELECT {'g.' + group + ', ' if group else ''}g.bin, g.bin_start, g.bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name}
FROM g LEFT JOIN c ON {grid_join}g.bin = c.bin"""


AMOUNT_HISTOGRAM = _histogram(
    f"{_APPROVED_AMOUNTS}, cut AS (SELECT quantile_cont(x, 0.99) AS p99 FROM amounts), "
    "vals AS (SELECT x FROM amounts, cut WHERE x <= cut.p99)",
    50,
    "payments",
    None,
)

SCORE_HISTOGRAM = _histogram(
    ",\n".join(BOTH)
    + ",\nvals AS (SELECT 'merchant' AS object_type, risk_score AS x FROM ms "
    "UNION ALL SELECT 'user', risk_score FROM us)",
    30,
    "entities",
    "object_type",
)

REVIEW_DIGEST = (
    f"WITH q AS ({DATA_QUALITY_SUMMARY}),\n"
    + ",\n".join(BOTH)
    + """
SELECT 'data_quality' AS section,
  CAST(CASE q."table" WHEN 'users' THEN 1 WHEN 'merchants' THEN 2 WHEN 'payments' THEN 3 ELSE 4 END AS BIGINT) AS position,
  '- `' || q."table" || '`: ' || q.rows || ' rows, ' || q.columns || ' columns, ' || q.duplicate_rows
    || ' duplicate rows, ' || q.missing_values_total || ' missing values.' AS line
FROM q
UNION ALL
SELECT 'top_merchants', queue_rank, '- `' || merchant_id || '` | score=' || printf('%.1f', risk_score)
  || ' | category=' || coalesce(category, 'nan') || ' | city=' || coalesce(city, 'nan')
  || ' | reasons: ' || risk_reasons || '.'
FROM ms WHERE queue_rank <= 5
UNION ALL
SELECT 'top_users', queue_rank, '- `' || user_id || '` | score=' || printf('%.1f', risk_score)
  || ' | segment=' || coalesce(segment, 'nan') || ' | city=' || coalesce(city, 'nan')
  || ' | reasons: ' || risk_reasons || '.'
FROM us WHERE queue_rank <= 5"""
)

RULE_BREAKDOWN_MERCHANT_RULES = (
    ("turnover_peer_ratio", "flag_high_turnover_vs_peer", "(coalesce(turnover_peer_ratio, 0.0) - 1.0) / 3.0", 0.35,
     "turnover is much higher than category-city peers"),
    ("avg_ticket_peer_ratio", "flag_high_avg_ticket_vs_peer", "(coalesce(avg_ticket_peer_ratio, 0.0) - 1.0) / 2.0",
     0.20, "average ticket is unusually high"),
    ("tx_count_peer_ratio", "flag_high_tx_count_vs_peer", "(coalesce(tx_count_peer_ratio, 0.0) - 1.0) / 2.5", 0.20,
     "transaction count is unusually high"),
    ("night_tx_share", "flag_high_night_share", "coalesce(night_tx_share, 0.0) / 0.40", 0.15,
     "high share of night transactions"),
    ("declined_share", "flag_high_declined_share", "coalesce(declined_share, 0.0) / 0.10", 0.10,
     "high declined transaction share"),
)
RULE_BREAKDOWN_USER_RULES = (
    ("total_amount_peer_ratio", "flag_high_amount_vs_peer", "(coalesce(total_amount_peer_ratio, 0.0) - 1.0) / 4.0",
     0.25, "total amount is much higher than segment-city peers"),
    ("tx_count_peer_ratio", "flag_high_tx_count_vs_peer", "(coalesce(tx_count_peer_ratio, 0.0) - 1.0) / 4.0", 0.20,
     "transaction count is unusually high"),
    ("max_daily_tx_count", "flag_burst_activity", "coalesce(CAST(max_daily_tx_count AS DOUBLE), 0.0) / 30.0", 0.20,
     "burst-like daily activity"),
    ("night_tx_share", "flag_high_night_share", "coalesce(night_tx_share, 0.0) / 0.45", 0.15,
     "high share of night transactions"),
    ("distinct_merchants", "flag_many_merchants", "coalesce(CAST(distinct_merchants AS DOUBLE), 0.0) / 35.0", 0.10,
     "transactions across many merchants"),
    ("declined_share", "flag_high_declined_share", "coalesce(declined_share, 0.0) / 0.20", 0.10,
     "high declined transaction share"),
)


def _breakdown(source: str, object_type: str, key: str, rules) -> str:
    parts = []
    for i, (metric, flag, comp, weight, reason) in enumerate(rules, start=1):
        parts.append(
            f"SELECT '{object_type}' AS object_type, {key} AS object_id, CAST({i} AS INTEGER) AS rule_order, "
            f"'{flag}' AS rule, '{metric}' AS metric, CAST({metric} AS DOUBLE) AS metric_value, "
            f"{_clip(comp)} AS component, CAST({weight} AS DOUBLE) AS weight, {flag} AS flag, "
            f"CASE WHEN {flag} = 1 THEN '{reason}' END AS reason FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


RULE_BREAKDOWN = _with(*BOTH) + (
    _breakdown("ms", "merchant", "merchant_id", RULE_BREAKDOWN_MERCHANT_RULES)
    + "\nUNION ALL\n"
    + _breakdown("us", "user", "user_id", RULE_BREAKDOWN_USER_RULES)
)

# Job name -> SQL stating its result.
BURST_ALERTS = """WITH once AS (SELECT DISTINCT * FROM payments WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL),
placed AS (
  SELECT *, CAST(tx_timestamp AS DATE) AS tx_date,
         row_number() OVER (PARTITION BY user_id, CAST(tx_timestamp AS DATE) ORDER BY tx_timestamp) AS place
  FROM once
)
SELECT user_id, tx_date, count(*) AS tx_count,
       CAST(max(tx_timestamp) FILTER (WHERE place = 25) AS TIMESTAMP) AS reached_at,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'approved'), 0) AS DOUBLE) AS approved_amount
FROM placed GROUP BY user_id, tx_date HAVING count(*) >= 25"""

_MONTHS = """months AS (
  SELECT *, CAST(date_trunc('month', tx_timestamp) AS DATE) AS month,
         CASE WHEN hour(tx_timestamp) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night
  FROM payments WHERE tx_timestamp IS NOT NULL
)"""

MONTHLY_ACTIVITY_TREND = f"""WITH {_MONTHS},
entities AS (
  SELECT 'merchant' AS object_type, merchant_id AS object_id, * FROM months
  UNION ALL SELECT 'user', user_id, * FROM months WHERE user_id IS NOT NULL
),
grid AS (
  SELECT object_type, object_id,
         CAST(unnest(range(min(month), (SELECT max(month) FROM months) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM entities GROUP BY object_type, object_id
),
filled AS (
  SELECT g.object_type, g.object_id, g.month, count(e.month) AS tx_count,
         CAST(coalesce(sum(e.amount) FILTER (WHERE e.status = 'approved'), 0) AS DOUBLE) AS turnover,
         avg(e.is_night) AS night_tx_share,
         avg(CASE WHEN e.month IS NULL THEN NULL WHEN e.status = 'declined' THEN 1 ELSE 0 END) AS declined_share
  FROM grid g LEFT JOIN entities e USING (object_type, object_id, month) GROUP BY ALL
),
history AS (
  SELECT *, avg(turnover) OVER earlier AS history_avg_turnover, avg(tx_count) OVER earlier AS history_avg_tx_count
  FROM filled
  WINDOW earlier AS (PARTITION BY object_type, object_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN history_avg_turnover > 0 THEN turnover / history_avg_turnover ELSE 0 END AS turnover_history_ratio,
       CASE WHEN history_avg_tx_count > 0 THEN tx_count / history_avg_tx_count ELSE 0 END AS tx_count_history_ratio
FROM history"""

MERCHANT_COHORTS = f"""WITH {_MONTHS},
cohorts AS (SELECT merchant_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month FROM merchants),
span AS (SELECT CAST(unnest(range(min(month), max(month) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS activity_month FROM months),
grid AS (
  SELECT cohort_month, activity_month, count(*) AS cohort_merchants
  FROM cohorts JOIN span ON activity_month >= cohort_month GROUP BY ALL
),
active AS (SELECT c.cohort_month, m.* FROM months m JOIN cohorts c USING (merchant_id))
SELECT g.cohort_month, g.activity_month,
       CAST(date_diff('month', g.cohort_month, g.activity_month) AS INTEGER) AS age_months,
       g.cohort_merchants, count(DISTINCT a.merchant_id) AS active_merchants,
       count(DISTINCT a.merchant_id) / g.cohort_merchants AS active_share,
       CAST(coalesce(sum(a.amount) FILTER (WHERE a.status = 'approved'), 0) AS DOUBLE) AS turnover,
       avg(a.is_night) AS night_tx_share,
       avg(CASE WHEN a.month IS NULL THEN NULL WHEN a.status = 'declined' THEN 1 ELSE 0 END) AS declined_share
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.month = g.activity_month
GROUP BY g.cohort_month, g.activity_month, g.cohort_merchants"""


def _anomaly(object_type: str, table: str, key: str, metrics: tuple[str, ...]) -> str:
    """Mean standardised metric of every scored entity, and its place."""
    z = " + ".join(
        f"CASE WHEN min(coalesce({m}, 0)) OVER () = max(coalesce({m}, 0)) OVER () THEN 0"
        f" ELSE (coalesce({m}, 0) - avg(coalesce({m}, 0)) OVER ()) / stddev_pop(coalesce({m}, 0)) OVER () END"
        for m in metrics
    )
    return f"""SELECT '{object_type}' AS object_type, 'anomaly' AS method, object_id, score,
  row_number() OVER (ORDER BY score DESC, object_id) AS rank
FROM (SELECT {key} AS object_id, round(({z}) / {len(metrics)}, 6) AS score FROM {table})"""


SCORE_METHOD_EVALUATION = _with(*BOTH) + f""",
methods AS (
  SELECT 'merchant' AS object_type, 'rule' AS method, merchant_id AS object_id, risk_score AS score, queue_rank AS rank FROM ms
  UNION ALL SELECT 'user', 'rule', user_id, risk_score, queue_rank FROM us
  UNION ALL {_anomaly("merchant", "ms", "merchant_id", ("turnover_peer_ratio", "avg_ticket_peer_ratio", "tx_count_peer_ratio", "night_tx_share", "declined_share"))}
  UNION ALL {_anomaly("user", "us", "user_id", ("total_amount_peer_ratio", "tx_count_peer_ratio", "max_daily_tx_count", "night_tx_share", "distinct_merchants", "declined_share"))}
),
labels AS (SELECT DISTINCT object_type, object_id FROM injected_cases),
found AS (
  SELECT object_type, method, object_id, rank, score,
         row_number() OVER (PARTITION BY object_type, method ORDER BY rank) AS found
  FROM methods JOIN labels USING (object_type, object_id)
)
SELECT *, found / rank AS precision, found / (SELECT count(*) FROM labels l WHERE l.object_type = f.object_type) AS recall
FROM found f"""

PAYMENT_QUARANTINE = """WITH once AS (SELECT *, count(*) AS copies FROM payments GROUP BY ALL),
checked AS (
  SELECT *, nullif(concat_ws(', ',
    CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users) THEN 'user_id' END,
    CASE WHEN merchant_id NOT IN (SELECT merchant_id FROM merchants) THEN 'merchant_id' END,
    CASE WHEN tx_timestamp IS NULL THEN 'tx_timestamp' END,
    CASE WHEN amount IS NULL OR amount <= 0 THEN 'amount' END,
    CASE WHEN status IS NULL THEN 'status' END), '') AS problems
  FROM once
)
SELECT tx_id, CAST(tx_timestamp AS DATE) AS tx_date, copies, problems IS NULL AS accepted, problems FROM checked"""

IMPOSSIBLE_TRAVEL = """WITH visits AS (
  SELECT DISTINCT tx_id, user_id, tx_timestamp, m.city
  FROM payments p JOIN merchants m USING (merchant_id)
  WHERE channel = 'card_present' AND user_id IS NOT NULL AND tx_timestamp IS NOT NULL AND m.city IS NOT NULL
)
SELECT v.tx_id, v.user_id, CAST(v.tx_timestamp AS TIMESTAMP) AS tx_timestamp, v.city,
       count(DISTINCT o.city) AS other_cities,
       min(abs(epoch_us(v.tx_timestamp) - epoch_us(o.tx_timestamp))) / 1000000 AS nearest_seconds
FROM visits v JOIN visits o ON v.user_id = o.user_id AND v.city <> o.city
  AND o.tx_timestamp BETWEEN v.tx_timestamp - INTERVAL 60 MINUTE AND v.tx_timestamp + INTERVAL 60 MINUTE
GROUP BY ALL"""

BY_JOB: dict[str, str] = {
    "payment_quarantine": PAYMENT_QUARANTINE,
    "impossible_travel": IMPOSSIBLE_TRAVEL,
    "burst_alert_stream": BURST_ALERTS,
    "monthly_activity_trend": MONTHLY_ACTIVITY_TREND,
    "merchant_cohorts": MERCHANT_COHORTS,
    "score_method_evaluation": SCORE_METHOD_EVALUATION,
    "anchor_date": ANCHOR_DATE,
    "lookback_filter": LOOKBACK_FILTER,
    "night_flag": NIGHT_FLAG,
    "out_of_home_flag": OUT_OF_HOME_FLAG,
    "approved_filter": APPROVED_FILTER,
    "enriched_transactions": ENRICHED_TRANSACTIONS,
    "merchant_profile": MERCHANT_PROFILE,
    "user_daily_activity": USER_DAILY_ACTIVITY,
    "user_daily_peaks": USER_DAILY_PEAKS,
    "user_profile": USER_PROFILE,
    "merchant_peer_means": MERCHANT_PEER_MEANS,
    "merchant_peer_fallback": MERCHANT_PEER_FALLBACK,
    "merchant_peer_rank": MERCHANT_PEER_RANK,
    "user_peer_means": USER_PEER_MEANS,
    "user_peer_rank": USER_PEER_RANK,
    "peer_group_sizes": PEER_GROUP_SIZES,
    "merchant_risk_metrics": MERCHANT_RISK_METRICS,
    "user_behavior_metrics": USER_BEHAVIOR_METRICS,
    "merchant_risk_scores": MERCHANT_RISK_SCORES,
    "user_risk_scores": USER_RISK_SCORES,
    "top_merchants": TOP_MERCHANTS,
    "top_users": TOP_USERS,
    "merchant_review_view": MERCHANT_REVIEW_VIEW,
    "user_review_view": USER_REVIEW_VIEW,
    "top_merchant_labels": TOP_MERCHANT_LABELS,
    "queue_position": QUEUE_POSITION,
    "risk_level_counts": RISK_LEVEL_COUNTS,
    "rule_breakdown": RULE_BREAKDOWN,
    "label_ids": LABEL_IDS,
    "injected_case_ranks": INJECTED_CASE_RANKS,
    "injected_case_recall": INJECTED_CASE_RECALL,
    "duplicate_rows": DUPLICATE_ROWS,
    "missing_values": MISSING_VALUES,
    "data_quality_summary": DATA_QUALITY_SUMMARY,
    "daily_turnover": DAILY_TURNOVER,
    "amount_quantile": AMOUNT_QUANTILE,
    "quantile_trim": QUANTILE_TRIM,
    "amount_histogram": AMOUNT_HISTOGRAM,
    "score_histogram": SCORE_HISTOGRAM,
    "review_digest": REVIEW_DIGEST,
}
