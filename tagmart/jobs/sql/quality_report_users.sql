-- The twelve declared checks of the staged users.
with u as (
    select id as user_id, reputation, creation_date, views as profile_views, up_votes, down_votes from users
),
r as (
    select 'stg_users' as model_name, 'not_null:user_id' as check_name, 'error' as severity, cast((select count(*) from u where user_id is null) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'not_null:reputation' as check_name, 'error' as severity, cast((select count(*) from u where reputation is null) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'not_null:creation_date' as check_name, 'error' as severity, cast((select count(*) from u where creation_date is null) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'not_null:profile_views' as check_name, 'error' as severity, cast((select count(*) from u where profile_views is null) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'not_null:up_votes' as check_name, 'error' as severity, cast((select count(*) from u where up_votes is null) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'not_null:down_votes' as check_name, 'error' as severity, cast((select count(*) from u where down_votes is null) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'unique:user_id' as check_name, 'error' as severity, cast((select count(*) from (select user_id from u where user_id is not null group by 1 having count(*) > 1)) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'min:reputation' as check_name, 'error' as severity, cast((select count(*) from u where reputation < 1) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'min:creation_date' as check_name, 'error' as severity, cast((select count(*) from u where creation_date < timestamptz '2008-01-01 00:00:00+00') as bigint) as failures
    union all
    select 'stg_users' as model_name, 'min:profile_views' as check_name, 'error' as severity, cast((select count(*) from u where profile_views < 0) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'min:up_votes' as check_name, 'error' as severity, cast((select count(*) from u where up_votes < 0) as bigint) as failures
    union all
    select 'stg_users' as model_name, 'min:down_votes' as check_name, 'error' as severity, cast((select count(*) from u where down_votes < 0) as bigint) as failures
)
select model_name, check_name, severity, failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from r
