-- All features as one list, with -999 for what is missing.
SELECT sk_id_curr, target, [if(isfinite(value), value, -999) FOR value IN raw] AS features
FROM (
    SELECT sk_id_curr, target, list_value(*COLUMNS(* EXCLUDE (sk_id_curr, target))) AS raw
    FROM (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM saved_features)
)
