"""DuckDB reference queries for the final outputs of the biosignal streaming jobs."""

from tablelearn.plans.icu_sql import WITH_RECORDS
from tablelearn.plans.mortality_sql import IS_CURRENT_MODEL, SCORE_COLUMNS, WITH_SCORES
from tablelearn.plans.text_sql import number, tokens

# DuckDB escapes non-printable bytes as \xNN, so any payload casts to text, even invalid UTF-8.
_PAYLOAD_TEXT = (
    r"regexp_replace(coalesce(payload::VARCHAR, ''), '\\x0[9A-D]', ' ', 'g')"
)

_WITH_MESSAGES = f"""
WITH checked AS (
    SELECT *, CASE WHEN len(features) <> 21 THEN 'wrong number of tokens'
                   WHEN list_count(features) <> 21 THEN 'bad number' END AS reason
    FROM (SELECT *, [{number("token")} FOR token IN {tokens(_PAYLOAD_TEXT)}] AS features
          FROM biosignal_messages)
),
readable AS (SELECT partition_no, msg_offset, sent_at, features FROM checked WHERE reason IS NULL),
scored AS (SELECT *, {SCORE_COLUMNS} FROM readable, mortality_models WHERE {IS_CURRENT_MODEL}),
outcomes AS (
    SELECT * FROM biosignal_messages LEFT JOIN scored USING (partition_no, msg_offset, sent_at)
)"""

UNLABELLED_MESSAGES = f"""
SELECT line_id, encode(coalesce(array_to_string(rest, ' '), '')) AS payload,
       len(rest)::INT AS n_tokens
FROM (SELECT line_id, {tokens("line_text")}[2:] AS rest FROM icu_test_lines)
"""

REPLAY_SCHEDULE = f"""
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS sequence_no,
       2 * sequence_no AS due_second, payload
FROM ({UNLABELLED_MESSAGES})
"""

MESSAGE_SCORES = f"""{_WITH_MESSAGES}
SELECT partition_no, msg_offset, features, probability, prediction FROM scored
"""

MESSAGE_OUTCOMES = f"""{_WITH_MESSAGES}
SELECT partition_no, msg_offset, if(features IS NULL, 'rejected', 'scored') AS outcome,
       probability, prediction
FROM outcomes
"""

LINE_OUTCOMES = f"""
WITH biosignal_messages AS (
    SELECT 0 AS partition_no, line_id AS msg_offset, 0 AS sent_at, payload
    FROM ({UNLABELLED_MESSAGES})
)
SELECT msg_offset AS line_id, if(features IS NULL, 'rejected', 'scored') AS outcome,
       features, probability, prediction
FROM ({_WITH_MESSAGES} FROM outcomes)
"""

ALARM_REASONS = f"""{_WITH_MESSAGES},
means AS (
    SELECT feature_no::INT AS feature_no, avg(x) AS train_mean
    FROM ({WITH_RECORDS} SELECT unnest(range(21)) AS feature_no, unnest(features) AS x FROM train)
    GROUP BY feature_no
),
terms AS (
    SELECT *, features[feature_no + 1] AS feature_value,
           coefficients[feature_no + 1] * (feature_value - train_mean) AS contribution
    FROM scored, means WHERE prediction = 1
)
SELECT partition_no, msg_offset, row_number() OVER strongest::INT AS place,
       feature_no, feature_value, train_mean, contribution, probability
FROM terms
WINDOW strongest AS (
    PARTITION BY partition_no, msg_offset ORDER BY round(contribution, 9) DESC, feature_no
)
QUALIFY place <= 3
"""

INVALID_MESSAGES = f"""{_WITH_MESSAGES}
SELECT partition_no, msg_offset, sent_at, payload, len(features)::INT AS n_tokens, reason
FROM checked WHERE reason IS NOT NULL
"""

SCORES_BY_ACTIVE_MODEL = f"""{_WITH_MESSAGES}
SELECT partition_no, msg_offset, model_id, probability, prediction
FROM (SELECT *, {SCORE_COLUMNS} FROM readable LEFT JOIN mortality_models ON saved_at <= sent_at)
QUALIFY row_number()
    OVER (PARTITION BY partition_no, msg_offset ORDER BY saved_at DESC, model_id DESC) = 1
"""

MESSAGE_PROFILE = f"""{_WITH_MESSAGES}
SELECT feature_no::INT AS feature_no, count(*) AS n_messages,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT unnest(range(21)) AS feature_no, unnest(features) AS x FROM readable)
GROUP BY feature_no
"""

FEATURE_DRIFT = f"""{WITH_RECORDS},
trained AS (
    SELECT feature_no::INT AS feature_no, avg(x) AS train_mean, stddev_samp(x) AS train_std
    FROM (SELECT unnest(range(21)) AS feature_no, unnest(features) AS x FROM train)
    GROUP BY feature_no
)
SELECT feature_no, train_mean, mean_value AS live_mean,
       (live_mean - train_mean) / nullif(train_std, 0) AS mean_shift,
       std_value / nullif(train_std, 0) AS spread_ratio
FROM trained FULL JOIN ({MESSAGE_PROFILE}) USING (feature_no)
"""

HOURLY_RISK = f"""{_WITH_MESSAGES}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
       count(features) AS n_scored, count(*) FILTER (prediction = 1) AS n_flagged,
       avg(probability) AS mean_probability
FROM outcomes GROUP BY hour_start
"""

CONFUSION_CELLS = f"""{WITH_SCORES}
SELECT label, prediction, count(line_id) AS n_records,
       n_records / nullif(sum(n_records) OVER (), 0) AS record_share
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, prediction)
LEFT JOIN current_scores USING (label, prediction) GROUP BY label, prediction
"""
