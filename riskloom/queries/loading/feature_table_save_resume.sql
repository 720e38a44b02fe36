-- The saved features unchanged, but for null in place of NaN.
SELECT
    CASE WHEN NOT isnan(COLUMNS(*)::DOUBLE) THEN COLUMNS(*) END,
    CASE WHEN target IS NULL THEN 'test' ELSE 'train' END AS split_name
FROM saved_features
