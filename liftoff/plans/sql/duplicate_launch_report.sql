SELECT api_id, count(*) AS occurrences, list_sort(list_distinct(list(page_no))) AS pages
FROM kept GROUP BY api_id HAVING count(*) > 1
