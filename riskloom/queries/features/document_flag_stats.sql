-- Totals of the flags, and the bias-corrected shape of the document flags.
WITH flags AS (
    SELECT
        sk_id_curr, flag_work_phone, flag_email,
        try_cast(regexp_extract(COLUMNS('flag_own_'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE),
        list_value(*COLUMNS('flag_doc')) AS documents
    FROM loan_applications
), moments AS (
    SELECT
        *,
        list_count(documents) AS n,
        list_sum([pow(flag - list_avg(documents), 2) FOR flag IN documents]) AS m2,
        list_sum([pow(flag - list_avg(documents), 3) FOR flag IN documents]) AS m3,
        list_sum([pow(flag - list_avg(documents), 4) FOR flag IN documents]) AS m4
    FROM flags
)
SELECT
    sk_id_curr,
    coalesce(list_sum(documents), 0)::BIGINT AS document_count,
    document_count AS total_documents,
    document_count / len(documents) AS document_submission_ratio,
    CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0
        ELSE round(n * sqrt(n - 1) / (n - 2) * m3 / pow(m2, 1.5), 9)
    END AS document_skew,
    CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0
        ELSE round((n * (n + 1) * (n - 1) * m4 / (m2 * m2) - 3 * pow(n - 1, 2)) / ((n - 2) * (n - 3)), 9)
    END AS document_kurtosis,
    list_sum([document_count, flag_work_phone, flag_email, flag_own_car, flag_own_home]) AS total_flags
FROM moments
