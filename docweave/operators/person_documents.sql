-- One document per person: the distinct existing films per document role, sorted by id.
-- DuckDB's lower() maps İ to plain i; the replace restores the Unicode default mapping.
with films as (
    select pf.person_id, c.name as role,
           list_sort(list(distinct {'id': f.id, 'title': f.title})) as films
    from persons_filmworks pf
    join career c on c.id = pf.role_id and c.name in ('actor', 'writer', 'director')
    join filmwork f on f.id = pf.filmwork_id
    group by all
)
select p.id, lower(replace(p.full_name, 'İ', 'i̇')) as full_name,
       a.films as acted_in, w.films as wrote, d.films as directed
from person p
left join films a on a.person_id = p.id and a.role = 'actor'
left join films w on w.person_id = p.id and w.role = 'writer'
left join films d on d.person_id = p.id and d.role = 'director'
