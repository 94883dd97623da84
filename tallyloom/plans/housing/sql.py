"""DuckDB SQL equivalents of the property sales queries."""

FILL_ADDRESSES = """
SELECT * REPLACE (
  coalesce(property_address, (SELECT min(p.property_address) FROM housing p WHERE p.parcel_id = h.parcel_id))
    AS property_address
)
FROM housing h
"""

ENTRIES = f"""(
  SELECT *, sale_date::DATE AS sale_date_converted,
         CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS vacancy,
         regexp_extract(property_address, '^[^,]*') AS street,
         CASE WHEN contains(property_address, ',') THEN regexp_replace(property_address, '^[^,]*,', '') END AS town,
         CASE WHEN len(regexp_split_to_array(owner_address, '[,.]')) <= 4
              THEN regexp_split_to_array(owner_address, '[,.]') END AS owner,
         row_number() OVER (sale ORDER BY unique_id) AS row_num, count(*) OVER sale AS n_entries
  FROM ({FILL_ADDRESSES})
  WINDOW sale AS (PARTITION BY parcel_id, property_address, sale_price, sale_date::DATE, legal_reference)
)"""

_OWNER_PARTS = """
nullif(owner[-3], '') AS owner_split_address, nullif(owner[-2], '') AS owner_split_city,
nullif(owner[-1], '') AS owner_split_state
"""

STANDARD_DATES = """
SELECT unique_id, sale_date::DATE::TIMESTAMP AS sale_date, sale_date::DATE AS sale_date_converted FROM housing
"""

ADDRESS_CANDIDATES = """
SELECT gap.unique_id, peer.unique_id AS peer_unique_id, parcel_id, peer.property_address AS filled_address
FROM housing gap JOIN housing peer USING (parcel_id)
WHERE gap.property_address IS NULL AND gap.unique_id <> peer.unique_id
"""

SPLIT_PROPERTY = f"""
SELECT unique_id, strpos(property_address, ',') AS comma_position,
       length(rtrim(property_address, ' ')) AS address_length,
       street AS property_split_address, town AS property_split_city
FROM {ENTRIES}
"""

SPLIT_OWNER = f"SELECT unique_id, {_OWNER_PARTS} FROM {ENTRIES}"

VACANCY_COUNTS = (
    "SELECT sold_as_vacant, count(sold_as_vacant) AS n FROM housing GROUP BY ALL"
)

RECODE_VACANCY = f"SELECT unique_id, sold_as_vacant AS raw_flag, vacancy AS sold_as_vacant FROM {ENTRIES}"

DUPLICATES = f"""
SELECT unique_id, parcel_id, property_address, sale_price, sale_date_converted, legal_reference, row_num
FROM {ENTRIES} WHERE row_num > 1
"""

CLEAN = f"""
SELECT unique_id, parcel_id, sale_price, legal_reference, vacancy AS sold_as_vacant, sale_date_converted,
       street AS property_split_address, town AS property_split_city, {_OWNER_PARTS}
FROM {ENTRIES}
"""

CLEANING_JOB = CLEAN

DEDUPLICATE = f"""
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference, sold_as_vacant,
       owner_address, tax_district, n_entries
FROM {ENTRIES} WHERE row_num = 1
"""

CLEANING_AUDIT = f"""
UNPIVOT (
  SELECT count(*) FILTER (sale_date <> sale_date_converted) AS time_dropped,
         count(*) FILTER (was_null AND spellings > 0) AS address_filled,
         count(*) FILTER (was_null AND spellings > 1) AS address_conflict,
         count(*) FILTER (property_address IS NULL) AS address_missing,
         count(*) FILTER (property_address NOT LIKE '%,%') AS no_comma,
         count(*) FILTER (owner_address IS NOT NULL AND owner IS NULL) AS owner_unsplit,
         count(*) FILTER (vacancy <> sold_as_vacant) AS flag_recoded,
         count(*) FILTER (row_num > 1) AS duplicate
  FROM {ENTRIES}
  JOIN (
    SELECT unique_id, property_address IS NULL AS was_null,
           (SELECT count(DISTINCT p.property_address) FROM housing p WHERE p.parcel_id = h.parcel_id) AS spellings
    FROM housing h
  ) USING (unique_id)
) ON COLUMNS(*) INTO NAME finding VALUE n_rows
"""

CITY_PRICE_STATS = f"""
SELECT city, count(*) AS n, q1, median, q3,
       count(*) FILTER (sale_price < q1 - 1.5 * (q3 - q1) OR sale_price > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (
  SELECT trim(town, ' ') AS city, sale_price, quantile_cont(sale_price, 0.25) OVER place AS q1,
         quantile_cont(sale_price, 0.5) OVER place AS median, quantile_cont(sale_price, 0.75) OVER place AS q3
  FROM {ENTRIES} WHERE row_num = 1 AND sale_price IS NOT NULL
  WINDOW place AS (PARTITION BY trim(town, ' '))
)
GROUP BY city, q1, median, q3
"""

INCREMENTAL_CLEAN = f"""
SELECT unique_id, parcel_id, property_address, sale_date_converted, sale_price, legal_reference,
       vacancy AS sold_as_vacant, row_num > 1 AS is_duplicate
FROM {ENTRIES}
"""
