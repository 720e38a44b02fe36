-- Amounts per person, the social circle and the region.
SELECT
    sk_id_curr,
    cnt_children / nullif(cnt_fam_members, 0) AS children_ratio,
    amt_annuity / nullif(cnt_fam_members, 0) AS annuity_per_person,
    amt_income_total / nullif(cnt_children + 1, 0) AS income_per_child,
    amt_income_total / nullif(cnt_fam_members, 0) AS income_per_family_member,
    income_per_family_member AS income_per_person,
    amt_credit / nullif(cnt_fam_members, 0) AS credit_per_family_member,
    credit_per_family_member AS credit_per_person,
    def_30_cnt_social_circle / nullif(obs_30_cnt_social_circle + 1, 0) AS social_circle_default_ratio,
    def_60_cnt_social_circle / nullif(obs_60_cnt_social_circle + 1, 0) AS social_circle_default_60_ratio,
    region_rating_client_w_city - region_rating_client AS region_rating_client_w_city_diff,
    greatest(region_rating_client_w_city, region_rating_client) AS region_rating_client_w_city_max
FROM loan_applications
