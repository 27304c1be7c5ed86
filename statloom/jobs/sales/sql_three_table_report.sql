SELECT l_orderkey, l_linenumber, o_custkey, p_name, year(o_orderdate)::INTEGER AS order_year
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
WHERE l_returnflag = 'R' AND o_orderstatus = 'F' AND contains(p_name, 'widget')
ORDER BY order_year NULLS LAST
