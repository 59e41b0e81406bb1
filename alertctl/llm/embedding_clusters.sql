-- Integer k-means that tries every centroid for every vector.
with recursive points as (
    select vec_id, [floor(256 * x::double)::bigint for x in embedding] as point
    from embeddings
    where len(embedding) = 64 and len([x for x in embedding if isfinite(x)]) = 64
), axes as (
    select vec_id, generate_subscripts(point, 1) as axis, unnest(point) as x from points
), seeds as (
    select vec_id, (row_number() over (order by sha256('2:' || vec_id)) - 1)::int as cluster
    from points
    qualify cluster < 40
), centroids as (
    select 0 as moves, cluster, axis, x as c from seeds join axes using (vec_id)
    union all
    select moves + 1, cluster, axis, coalesce(((total - (total % size + size) % size) // size)::bigint, c)
    from centroids
    left join (
        select cluster, axis, sum(x) as total, count(*) as size
        from (select vec_id, first(cluster order by distance, cluster) as cluster
              from (select vec_id, cluster, sum((x - c) * (x - c)) as distance
                    from axes join centroids using (axis) group by all)
              group by all)
        join axes using (vec_id)
        group by all) using (cluster, axis)
    where moves < 5
), members as (
    select distinct on (vec_id) vec_id, cluster, sum((x - c) * (x - c))::bigint as distance
    from axes join centroids using (axis)
    where moves = 5
    group by all
    order by distance, cluster
), digests as (
    select cluster, sha256(string_agg(c, ',' order by axis)) as centroid_sha256
    from centroids
    where moves = 5
    group by all
)
select vec_id, cluster, distance, (sum(distance) over (partition by cluster))::bigint as cluster_inertia,
       (sum(distance) over ())::bigint as inertia, centroid_sha256
from members
join digests using (cluster)
