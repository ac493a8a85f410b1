-- Problems in the saved sync state.
with keyed as (
    select source, run_id, committed_at, max(watermark) as kmax
    from sync_state where watermark is not null group by all
), prior as (
    select k.source, k.run_id, k.committed_at,
           (select max(k2.kmax) from keyed k2 where k2.source = k.source
              and (k2.run_id < k.run_id or (k2.run_id = k.run_id and k2.committed_at < k.committed_at)))
           as prior_max
    from keyed k
), runs as (select distinct run_id from sync_state)
select run_id, source, 'null_watermark' as problem, count(*) as rows
from sync_state where watermark is null group by run_id, source
union all
select run_id, source, 'repeated_row', cast(sum(n) as bigint) from (
    select run_id, source, count(*) as n from sync_state
    group by run_id, source, watermark, committed_at having count(*) > 1
) group by run_id, source
union all
select s.run_id, s.source, 'regression', count(*)
from sync_state s join prior p on p.source = s.source and p.run_id = s.run_id
     and p.committed_at = s.committed_at
where s.watermark < p.prior_max group by s.run_id, s.source
union all
select r.run_id, x.source, 'skipped_source', 0
from runs r cross join (values ('filmwork'), ('person'), ('genre')) x(source)
where not exists (select 1 from sync_state s where s.run_id = r.run_id and s.source = x.source)
union all
select run_id, source, 'unknown_source', count(*)
from sync_state where source is null or source not in ('filmwork', 'person', 'genre')
group by run_id, source
