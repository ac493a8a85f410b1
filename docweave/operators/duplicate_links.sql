-- Bridge rows stored at least twice (NULL role ids group together).
select 'persons_filmworks' as bridge, filmwork_id, person_id as other_id, role_id,
       count(*) as copies
from persons_filmworks group by filmwork_id, person_id, role_id having count(*) >= 2
union all
select 'genres_filmworks', filmwork_id, genre_id, null, count(*)
from genres_filmworks group by filmwork_id, genre_id having count(*) >= 2
