-- Exact titles shared by two or more films.
select title, count(*) as films, list_sort(list(id)) as film_ids
from filmwork where title is not null group by title having count(*) >= 2
