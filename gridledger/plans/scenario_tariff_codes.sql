-- Every site with a region crossed with every scenario: the region is the upper-cased last segment of
-- the tariff code of the site's first agreement (earliest valid_from, then agreement_id); tariff codes
-- are built from the scenario's products and counted among the published unit rates.
WITH site_agreements AS (
    WITH latest AS (
        SELECT site_id, payload
        FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY received_at DESC, payload_id DESC) AS rn
              FROM account_payloads)
        WHERE rn = 1
    ),
    properties AS (
        SELECT site_id, CAST(p.key AS INTEGER) AS i, p.value AS property
        FROM latest, json_each(payload, '$.properties') AS p
    ),
    meter_points AS (
        SELECT site_id, i, CAST(m.key AS INTEGER) AS j, m.value AS meter_point,
               CASE WHEN CAST(json_extract(m.value, '$.is_export') AS BOOLEAN) THEN 'export' ELSE 'import' END AS direction
        FROM properties, json_each(property, '$.electricity_meter_points') AS m
    ),
    agreements AS (
        SELECT site_id, direction,
               'mp_' || substr(sha256(i || ':' || j || ':' || json_extract_string(meter_point, '$.mpan') || ':'
                                      || direction), 1, 16) AS meter_point_id,
               CAST(a.key AS INTEGER) AS k,
               json_extract_string(a.value, '$.tariff_code') AS tariff_code,
               CAST(json_extract_string(a.value, '$.valid_from') AS TIMESTAMPTZ) AS valid_from,
               CAST(json_extract_string(a.value, '$.valid_to') AS TIMESTAMPTZ) AS valid_to
        FROM meter_points, json_each(meter_point, '$.agreements') AS a
    )
    SELECT site_id,
           'agreement_' || substr(sha256(meter_point_id || ':' || k || ':' || tariff_code || ':'
                                         || strftime(timezone('UTC', valid_from), '%Y-%m-%dT%H:%M:%S') || '+00:00'),
                                  1, 16) AS agreement_id,
           meter_point_id, direction, tariff_code,
           CASE WHEN len(string_split(tariff_code, '-')) >= 4
                THEN array_to_string(string_split(tariff_code, '-')[3:len(string_split(tariff_code, '-')) - 1], '-')
           END AS product_code,
           valid_from, valid_to
    FROM agreements
),
regions AS (
    SELECT site_id, upper(split_part(tariff_code, '-', -1)) AS region
    FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY valid_from NULLS LAST, agreement_id) AS rn
          FROM site_agreements WHERE tariff_code IS NOT NULL)
    WHERE rn = 1
),
codes AS (
    SELECT r.site_id, s.scenario_name, r.region,
           'E-1R-' || s.import_product_code || '-' || r.region AS import_tariff_code,
           'E-1R-' || s.export_product_code || '-' || r.region AS export_tariff_code
    FROM regions AS r, tariff_scenarios AS s
),
unit_counts AS (
    SELECT tariff_code, count(*) AS n FROM scenario_rates WHERE rate_kind = 'unit' GROUP BY tariff_code
)
SELECT c.site_id, c.scenario_name, c.region, c.import_tariff_code, c.export_tariff_code,
       coalesce(i.n, 0) AS import_rate_count, coalesce(e.n, 0) AS export_rate_count
FROM codes AS c
LEFT JOIN unit_counts AS i ON i.tariff_code = c.import_tariff_code
LEFT JOIN unit_counts AS e ON e.tariff_code = c.export_tariff_code
