"""DuckDB reference SQL for the expected results of the flower queries."""

_WITH_FLOWERS = """
WITH measures(position, name) AS (
    VALUES (1, 'sepal_length'), (2, 'sepal_width'), (3, 'petal_length'), (4, 'petal_width')
),
checked AS (
    SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width] AS features, species,
           CASE WHEN isfinite(sepal_length) IS NOT TRUE THEN 'sepal_length is missing or not finite'
                WHEN isfinite(sepal_width) IS NOT TRUE THEN 'sepal_width is missing or not finite'
                WHEN isfinite(petal_length) IS NOT TRUE THEN 'petal_length is missing or not finite'
                WHEN isfinite(petal_width) IS NOT TRUE THEN 'petal_width is missing or not finite'
                WHEN coalesce(species, '') = '' THEN 'species is missing' END AS reason
    FROM flowers
),
usable AS (
    SELECT sample_id, features, species, md5('0|' || sample_id) AS digest,
           if(('0x' || digest[:8])::BIGINT % 10000 < 7000, 'train', 'test') AS split_name
    FROM checked WHERE reason IS NULL
),
train_species AS (
    SELECT species, (row_number() OVER (ORDER BY species) - 1)::INT AS class_no, count(*) AS size,
           [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centre
    FROM usable WHERE split_name = 'train' GROUP BY species
),
measure_pairs AS (
    SELECT species, a.name AS x_name, b.name AS y_name,
           features[a.position] AS x, features[b.position] AS y
    FROM usable, measures a, measures b WHERE a.position < b.position
)"""

VALIDATED_FLOWERS = f"""{_WITH_FLOWERS}
SELECT sample_id, if(reason IS NULL, features, NULL) AS features, species,
       reason IS NULL AS is_valid, reason
FROM checked
"""

SPECIES_INDEX = f"""{_WITH_FLOWERS}
SELECT species, (row_number() OVER (ORDER BY species) - 1)::INT AS species_index,
       count(*) AS n_flowers
FROM usable GROUP BY species
"""

EXACT_SPLIT = f"""{_WITH_FLOWERS}
SELECT sample_id, species, row_number() OVER (ORDER BY digest, sample_id) AS shuffle_no,
       if(10 * shuffle_no <= 7 * count(*) OVER (), 'train', 'test') AS split_name
FROM usable
"""

ONE_HOT_SPECIES = f"""{_WITH_FLOWERS}
SELECT sample_id, split_name, species, coalesce(class_no, k)::INT AS species_index,
       [(slot IS NOT DISTINCT FROM class_no)::INT FOR slot IN range(k)] AS one_hot
FROM usable LEFT JOIN train_species USING (species), (SELECT count(*) AS k FROM train_species)
"""

SPECIES_PROFILE = f"""{_WITH_FLOWERS}
SELECT species, name AS measure_name, count(*) AS n_flowers,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, features[position] AS x FROM usable, measures) GROUP BY species, name
"""

PAIR_BINS = f"""{_WITH_FLOWERS}
SELECT species, x_name, y_name, floor(2 * x)::BIGINT AS x_bin, floor(2 * y)::BIGINT AS y_bin,
       count(*) AS n_flowers
FROM measure_pairs GROUP BY ALL
"""

CORRELATIONS = f"""{_WITH_FLOWERS}
SELECT coalesce(species, '') AS species, x_name, y_name, count(*) AS n_flowers,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM measure_pairs GROUP BY x_name, y_name, ROLLUP (measure_pairs.species)
"""

NEAREST_MEAN_METRICS = f"""{_WITH_FLOWERS},
logits AS (
    SELECT sample_id, train_species.species AS guess, guess = usable.species AS is_right,
           ln(size) - list_sum([(features[i] - centre[i]) ** 2 FOR i IN range(1, 5)]) AS logit
    FROM usable, train_species
),
judged AS (
    SELECT sample_id, first(is_right ORDER BY logit DESC, guess) AS is_hit,
           sum(odds) FILTER (is_right) / sum(odds) AS chance
    FROM (SELECT *, exp(logit - max(logit) OVER (PARTITION BY sample_id)) AS odds FROM logits)
    GROUP BY sample_id
)
SELECT split_name, count(sample_id) AS n_flowers, count(sample_id) - count(chance) AS n_unseen,
       count(*) FILTER (is_hit) / nullif(n_flowers, 0) AS accuracy,
       avg(-ln(greatest(chance, 1e-15))) FILTER (chance IS NOT NULL) AS cross_entropy
FROM (VALUES ('train'), ('test')) AS splits(split_name)
LEFT JOIN usable USING (split_name) LEFT JOIN judged USING (sample_id) GROUP BY split_name
"""
