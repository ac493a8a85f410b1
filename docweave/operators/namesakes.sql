-- People whose names match after lower-casing and collapsing white space.
with p as (
    select id, lower(replace(trim(regexp_replace(full_name, '\s+', ' ', 'g')), 'İ', 'i̇')) as norm_name
    from person
), groups as (
    select norm_name, count(*) as persons, list_sort(list(id)) as person_ids
    from p where norm_name is not null and norm_name <> ''
    group by norm_name having count(*) >= 2
)
select gr.norm_name, gr.persons, gr.person_ids,
       (select count(*) from persons_filmworks pf join p on p.id = pf.person_id
        where p.norm_name = gr.norm_name) as credits
from groups gr
