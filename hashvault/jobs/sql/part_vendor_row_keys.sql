SELECT 'HUB_PART' AS TABLE_NAME, md5(CAST(p_partkey AS VARCHAR)) AS ROW_KEY, CAST(NULL AS VARCHAR) AS HASHDIFF
FROM (SELECT DISTINCT p_partkey FROM part WHERE p_partkey IS NOT NULL)
UNION ALL
SELECT 'HUB_VENDOR', md5(CAST(s_suppkey AS VARCHAR)), NULL
FROM (SELECT DISTINCT s_suppkey FROM supplier WHERE s_suppkey IS NOT NULL)
UNION ALL
SELECT 'LINK_PART_VENDOR', md5(CAST(l_partkey AS VARCHAR) || '|' || CAST(l_suppkey AS VARCHAR)), NULL
FROM (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL)
UNION ALL
SELECT DISTINCT 'SAT_PART_DETAILS', md5(CAST(p_partkey AS VARCHAR)),
       md5(coalesce(p_name, '') || '|' || coalesce(p_brand, '') || '|' || coalesce(p_type, '') || '|' ||
           coalesce(CAST(p_size AS VARCHAR), ''))
FROM part WHERE p_partkey IS NOT NULL
UNION ALL
SELECT DISTINCT 'SAT_VENDOR_DETAILS', md5(CAST(s_suppkey AS VARCHAR)),
       md5(coalesce(s_name, '') || '|' || coalesce(CAST(s_nationkey AS VARCHAR), ''))
FROM supplier WHERE s_suppkey IS NOT NULL
