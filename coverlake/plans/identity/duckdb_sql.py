"""DuckDB reference queries for the identity jobs, using brute-force pair and path searches."""

from coverlake.plans.duckdb_views import with_views, trim, union_all

CUSTOMER_NEAR_DUPLICATES = with_views("""
    SELECT customer_id_a, customer_id_b, dob, city, CAST(levenshtein(
            -- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
            array_to_string(list_transform(x, lambda c: chr(list_position(letters, c))), ''),
            array_to_string(list_transform(y, lambda c: chr(list_position(letters, c))), '')
        ) AS INTEGER) AS name_distance
    FROM (
        SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, dob, city,
            string_split(lower(a.name), '') AS x, string_split(lower(b.name), '') AS y,
            list_sort(list_distinct(x || y)) AS letters
        FROM typed_customer a JOIN typed_customer b USING (dob, city)
        WHERE a.customer_id < b.customer_id AND a.name <> '' AND b.name <> '' AND city <> ''
            AND abs(length(a.name) - length(b.name)) <= 2)
    WHERE name_distance <= 2""")

_IDENTITY_NUMBER_LINKS = union_all(
    f"""SELECT {trim("customer_id")} AS id,
            CASE WHEN regexp_full_match(replace({name}, ' ', ''), '[0-9]{{{digits}}}')
                AND regexp_matches({name}, '[1-9]') THEN replace({name}, ' ', '') END AS link
        FROM {feed} WHERE id <> ''"""
    for feed in (
        "customer_staging",
        "customer_identity_staging",
        "insurance_dataset_staging",
    )
    for name, digits in (("aadhaar_number", 12), ("dl_number", 8))
)
_POLICY_LINKS = "SELECT customer_id AS id, 'policy ' || policy_id AS link FROM holdings"
_NEIGHBOURS = (
    "SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b USING (link)"
)


def _with_components(links_sql: str) -> str:
    return f"""
        WITH RECURSIVE links AS (SELECT DISTINCT * FROM ({links_sql})), neighbours AS ({_NEIGHBOURS}),
        reached(id, origin) AS (
            SELECT DISTINCT id, id FROM links
            UNION
            SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE origin < other),
        components AS (
            SELECT id AS customer_id, min(origin) AS component FROM reached GROUP BY id)"""


IDENTITY_CLUSTERS = f"""{_with_components(_IDENTITY_NUMBER_LINKS)}
    SELECT customer_id, component AS cluster_id,
        count(*) OVER (PARTITION BY component) AS cluster_size
    FROM components"""

COINSURED_GROUPS = with_views(f"""{_with_components(_POLICY_LINKS)}
    SELECT component AS group_id, customers, count(*) AS policies,
        coalesce(sum(coverage_amount), 0) AS total_coverage
    FROM (SELECT DISTINCT component, policy_id FROM components JOIN holdings USING (customer_id))
    JOIN (SELECT component, count(*) AS customers FROM components GROUP BY ALL) USING (component)
    LEFT JOIN last_policy USING (policy_id) GROUP BY component, customers""")

INVESTIGATION_DISTANCE = with_views(f"""
    WITH RECURSIVE links AS ({_IDENTITY_NUMBER_LINKS} UNION {_POLICY_LINKS}), neighbours AS ({_NEIGHBOURS}),
    reached(id, hops, nearest_source) USING KEY (id) AS (
        SELECT DISTINCT {trim("p.customer_id")}, 0, {trim("p.customer_id")}
        FROM last_policy p JOIN last_claim k USING (policy_id)
        WHERE k.investigation_required AND k.status = 'Rejected'
        UNION ALL
        SELECT other, min(hops) + 1, min(nearest_source) FROM reached JOIN neighbours USING (id)
        WHERE other NOT IN (SELECT id FROM recurring.reached) GROUP BY other)
    SELECT id AS customer_id, hops, nearest_source FROM reached""")
