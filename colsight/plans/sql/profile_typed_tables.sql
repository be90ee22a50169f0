-- uses: warehouse_values AS counted, profiled
SELECT * REPLACE (
    IF(column_name IN ('o_totalprice', 'l_quantity', 'l_extendedprice', 'l_discount', 'l_tax',
                       'c_acctbal', 'p_retailprice'), NULL, frequent_values) AS frequent_values)
FROM profiled
