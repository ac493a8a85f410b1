-- Bridge rows pointing at rows that do not exist, one row per distinct link and problem.
with pf as (
    select filmwork_id, person_id, role_id, count(*) as links
    from persons_filmworks group by all
), gf as (
    select filmwork_id, genre_id, count(*) as links from genres_filmworks group by all
)
select 'persons_filmworks' as bridge, filmwork_id, person_id as other_id, role_id,
       'missing_film' as problem, links
from pf where filmwork_id not in (select id from filmwork)
union all
select 'persons_filmworks', filmwork_id, person_id, role_id, 'missing_person', links
from pf where person_id not in (select id from person)
union all
select 'persons_filmworks', filmwork_id, person_id, role_id, 'missing_role', links
from pf where role_id is not null and role_id not in (select id from career)
union all
select 'persons_filmworks', filmwork_id, person_id, role_id, 'null_role', links
from pf where role_id is null
union all
select 'genres_filmworks', filmwork_id, genre_id, null, 'missing_film', links
from gf where filmwork_id not in (select id from filmwork)
union all
select 'genres_filmworks', filmwork_id, genre_id, null, 'missing_genre', links
from gf where genre_id not in (select id from genre)
