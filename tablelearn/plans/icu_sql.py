"""DuckDB reference SQL for the expected results of the queries on the labelled ICU files."""

from tablelearn.plans.text_sql import number, tokens

# CTEs shared by all queries on these files. A query may append its own CTEs.
WITH_RECORDS = f"""
WITH icu_lines AS (
    SELECT *, [{number("token")} FOR token IN {tokens("line_text")}] AS numbers
    FROM (SELECT 'icu_train_lines' AS source_name, line_id, line_text FROM icu_train_lines
          UNION ALL SELECT 'icu_test_lines', line_id, line_text FROM icu_test_lines)
),
checked_lines AS (
    SELECT *, CASE WHEN len(numbers) <> 22 THEN 'wrong number of tokens'
                   WHEN list_count(numbers) <> 22 THEN 'bad number'
                   WHEN numbers[1] NOT IN (0, 1) THEN 'bad label' END AS reason
    FROM icu_lines
),
records AS (
    SELECT source_name, line_id, (numbers[1] = 1)::INT AS label, numbers[2:] AS features,
           (('0x' || md5('42|' || line_id)[:8])::BIGINT % 10)::INT AS fold
    FROM checked_lines WHERE reason IS NULL
),
train AS (SELECT * FROM records WHERE source_name = 'icu_train_lines'),
test AS (SELECT * FROM records WHERE source_name = 'icu_test_lines')"""

RECORDS = f"{WITH_RECORDS} SELECT source_name, line_id, label, features FROM records"

INVALID_LINES = f"""{WITH_RECORDS}
SELECT source_name, line_id, line_text, len(numbers)::INT AS n_tokens, reason
FROM checked_lines WHERE reason IS NOT NULL
"""

OVERLAPPING_RECORDS = f"""{WITH_RECORDS}
SELECT test.line_id, test.label, count(*) AS n_train_matches,
       count(*) FILTER (train.label <> test.label) AS n_other_label
FROM test JOIN train USING (features) GROUP BY test.line_id, test.label
"""

FEATURE_PROFILE = f"""{WITH_RECORDS}
SELECT source_name, label, feature_no::INT AS feature_no, count(*) AS n_records,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, unnest(range(21)) AS feature_no, unnest(features) AS x FROM records)
GROUP BY source_name, label, feature_no
"""

RECORD_FOLDS = f"""{WITH_RECORDS}
SELECT line_id, label, fold, count(*) OVER (PARTITION BY fold) AS fold_records,
       sum(label) OVER (PARTITION BY fold)::BIGINT AS fold_positives
FROM train
"""
