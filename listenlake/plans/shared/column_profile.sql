{row_count: count(*),
 null_count: count(*) - count(COLUMNS(*)),
 empty_count: count(nullif(COLUMNS(*)::VARCHAR = '', false)),
 distinct_count: count(DISTINCT COLUMNS(*))}
