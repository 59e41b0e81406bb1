select event_id, transaction_date, decision_id, clnt_no, ar_id, activity,
       count(*) over (partition by transaction_date) as stratum_size,
       least(stratum_size, 10) / stratum_size as selection_prob, 1 / selection_prob as sampling_weight
from sampling_frame
qualify row_number() over (partition by transaction_date
                           order by md5('42|' || coalesce(decision_id, event_id::text)), event_id) <= 10
