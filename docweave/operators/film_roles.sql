-- Distinct people per existing film and career name, names unchanged, sorted by id.
select pf.filmwork_id, c.name as role,
       list_sort(list(distinct {'id': p.id, 'full_name': p.full_name})) as people
from persons_filmworks pf
join career c on c.id = pf.role_id
join person p on p.id = pf.person_id
where c.name is not null and pf.filmwork_id in (select id from filmwork)
group by pf.filmwork_id, c.name
