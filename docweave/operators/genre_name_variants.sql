-- Genre names equal after trimming white space and lower-casing, held by two or more ids.
with g as (
    select id, name, lower(replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), 'İ', 'i̇')) as norm_name
    from genre where name is not null
), groups as (
    select norm_name, list_sort(list(distinct id)) as genre_ids, list_sort(list(distinct name)) as names
    from g group by norm_name having count(distinct id) >= 2
)
select gr.norm_name, gr.genre_ids, gr.names,
       (select count(*) from genres_filmworks gf join g on g.id = gf.genre_id
        where g.norm_name = gr.norm_name) as links
from groups gr
