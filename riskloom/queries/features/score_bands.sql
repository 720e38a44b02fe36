-- 550 right-closed bins per external score, and the credit bands they fall into.
WITH scores AS (
    SELECT sk_id_curr, unnest([1, 2, 3]) AS source, unnest([ext_source_1, ext_source_2, ext_source_3]) AS x
    FROM loan_applications
), binned AS (
    SELECT
        *,
        min(x) OVER (PARTITION BY source) AS low,
        max(x) OVER (PARTITION BY source) AS high,
        CASE WHEN x IS NULL THEN NULL WHEN low = high THEN 274
            ELSE least(greatest(ceil(550 * (x - low) / (high - low)) - 1, 0), 549)
        END::INTEGER AS bin
    FROM scores
), banded AS (
    SELECT *, CASE
        WHEN bin IN (260, 360, 425) THEN bin
        WHEN bin < 260 THEN 0 WHEN bin < 360 THEN 1 WHEN bin < 425 THEN 2 WHEN bin < 460 THEN 3
        WHEN bin >= 460 THEN 4
    END AS cut
    FROM binned
)
SELECT
    sk_id_curr,
    max(bin) FILTER (source = 1) AS ext_source_1_bin,
    max(bin) FILTER (source = 2) AS ext_source_2_bin,
    max(bin) FILTER (source = 3) AS ext_source_3_bin,
    max(cut) FILTER (source = 1) AS ext_source_1_cut,
    max(cut) FILTER (source = 2) AS ext_source_2_cut,
    max(cut) FILTER (source = 3) AS ext_source_3_cut,
    avg(cut) AS ext_source_cut_mean
FROM banded
GROUP BY sk_id_curr
