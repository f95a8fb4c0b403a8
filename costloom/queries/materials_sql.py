"""DuckDB SQL equivalents of the queries in `costloom.queries.materials` that can be expressed in SQL."""

from costloom.queries import shared_sql as shared
from costloom.queries.shared_sql import (
    HAS_SHEET_KEY,
    PRICE_TIMES_QUANTITY,
    SHEET,
    to_micros,
    divide_and_round,
)

_GRAPH = """
materials AS (SELECT DISTINCT pri_customerid AS material FROM pri WHERE pri_customerid IS NOT NULL),
uses AS (SELECT DISTINCT pri_customerid AS material, pri_part AS input FROM pri
         WHERE pri_customerid IS NOT NULL AND pri_part IN (FROM materials))
"""

MATERIAL_LEVELS = f"""
WITH RECURSIVE {_GRAPH},
reaches AS (
    FROM uses
    UNION SELECT reaches.material, uses.input FROM reaches JOIN uses ON uses.material = reaches.input),
looping AS (SELECT material FROM reaches WHERE input IN (SELECT input FROM reaches WHERE material = input)),
chains AS (
    SELECT material, 0::BIGINT AS length FROM materials ANTI JOIN looping USING (material)
    UNION SELECT uses.material, length + 1 FROM chains JOIN uses ON uses.input = chains.material
          WHERE uses.material NOT IN (FROM looping))
SELECT material AS pri_customerid,
       (SELECT count(*) FROM uses WHERE uses.material = materials.material) AS direct_inputs,
       (SELECT max(length) FROM chains WHERE chains.material = materials.material) AS cost_level
FROM materials
"""

PRICE_CHANGE_REACH = f"""
WITH RECURSIVE {_GRAPH},
walks AS (
    SELECT DISTINCT pri_customerid AS material, [pri_customerid] AS walk FROM ({shared.find_repair_candidates()})
    UNION ALL SELECT uses.material, list_append(walk, uses.material)
              FROM walks JOIN uses ON uses.input = walks.material WHERE NOT list_contains(walk, uses.material))
SELECT material AS pri_customerid, len(walk) - 1 AS hops, walk[1] AS origin
FROM walks QUALIFY row_number() OVER (PARTITION BY material ORDER BY hops, origin) = 1
"""

PROPAGATE_MASTER_PRICES = f"""
WITH prices AS (
    SELECT asp_id AS material, asp_vendormaterialno AS assembly, carried.asp_purprice AS was,
           asp.asp_purprice AS becomes, was IS DISTINCT FROM becomes AS moved
    FROM asp LEFT JOIN asp_propagated carried USING (asp_id, asp_vendormaterialno)),
moves AS (
    SELECT material, if(len(earlier) = 1, earlier[1], NULL) AS was, later[1] AS becomes
    FROM (SELECT material, list(DISTINCT was) AS earlier, list(DISTINCT becomes) AS later
          FROM prices GROUP BY material HAVING bool_or(moved))
    WHERE len(later) = 1 AND later[1] IS NOT NULL)
SELECT 'pld' AS target_table, pld_nbr AS row_id, material, pld_price AS old_price, becomes AS new_price
FROM pld JOIN prices ON pld_id = material AND pld_vendormaterialno = assembly
WHERE moved AND becomes IS NOT NULL AND pld_price IS DISTINCT FROM becomes
UNION ALL
SELECT 'pri', pri_nbr, material, pri_tbprice, becomes
FROM pri JOIN moves ON pri_part = material
WHERE pri_newcostchk IN ('Y1', 'Y2') AND pri_tbprice IS DISTINCT FROM becomes
UNION ALL
SELECT 'odi', odi_nbr, material, odi_price,
       {divide_and_round(to_micros("odi_price") + " * " + to_micros("becomes"), to_micros("was"))} AS new_price
FROM odi JOIN moves ON odi_customerid = material
WHERE was > 0 AND becomes > 0 AND new_price <> odi_price
"""

REBUILD_BILL_OF_MATERIALS = f"""
SELECT {SHEET}, component, if(direct_inputs >= 0, 'made', 'bought') AS sourcing, cost_level, line_count, quantity,
       stored_cost, CASE WHEN listings = 1 THEN listed_price END AS master_price,
       if(master_price IS NULL, own_cost,
          {shared.share("quantity", "master_price", "1")})::DECIMAL(28,6) AS refreshed_cost
FROM (SELECT {SHEET}, pri_part AS component, count(*) AS line_count, sum(pri_perqty)::DECIMAL(28,6) AS quantity,
             sum(pri_cost)::DECIMAL(28,6) AS stored_cost, sum({PRICE_TIMES_QUANTITY}) AS own_cost
      FROM pri
      WHERE {HAS_SHEET_KEY} AND (pri_part IN (SELECT pri_customerid FROM pri)
                              OR NOT (pri_part LIKE '不良率%' OR pri_part LIKE '佣金%' OR pri_part LIKE '%才'))
      GROUP BY ALL)
LEFT JOIN ({MATERIAL_LEVELS}) levels (component) USING (component)
LEFT JOIN (SELECT asp_id AS component, count(*) AS listings, max(asp_purprice) AS listed_price
           FROM asp GROUP BY ALL) USING (component)
"""
