-- Credits per role id (NULL included), plus careers never used.
with used as (
    select role_id, count(*) as links, count(distinct filmwork_id) as films,
           count(distinct person_id) as people
    from persons_filmworks group by role_id
)
select u.role_id, c.name as role_name, u.links, u.films, u.people,
       coalesce(c.name in ('actor', 'writer', 'director'), false) as in_document
from used u left join career c on c.id = u.role_id
union all
select c.id, c.name, 0, 0, 0, coalesce(c.name in ('actor', 'writer', 'director'), false)
from career c where c.id not in (select role_id from used where role_id is not null)
