-- Rows (repeats counted) and declared columns of each catalogue table.
select 'filmwork' as "table", count(*) as "rows", 5 as "columns" from filmwork
union all select 'person', count(*), 3 from person
union all select 'genre', count(*), 3 from genre
union all select 'career', count(*), 2 from career
union all select 'persons_filmworks', count(*), 3 from persons_filmworks
union all select 'genres_filmworks', count(*), 2 from genres_filmworks
