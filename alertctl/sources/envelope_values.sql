-- Every envelope of the four feeds with all the values that any feed is read for.
with envelopes as (
    select 'decision_feed' as feed, * from decision_feed
    union all select 'inbox_feed', * from inbox_feed
    union all select 'preference_load', * from preference_load
    union all select 'preference_feed', * from preference_feed
), documents as (
    select feed, event_id, partition_date, eventattributes,
           try_cast(eventattributes['eventPayload'] as json) as payload,
           try_cast(eventattributes['SourceEventHeader'] as json) as header
    from envelopes
), members as (
    select feed, event_id, partition_date, payload, header,
           eventattributes['ess_process_timestamp'] as process_ts,
           eventattributes['ess_src_event_timestamp'] as source_ts,
           header ->> 'eventTimestamp' as event_ts,
           header ->> 'eventActivityName' as activity,
           payload ->> if(feed like 'preference%', 'preferenceType', 'alertType') as event_type,
           payload ->> 'decisionId' as decision_id,
           payload ->> 'clientId' as client_id,
           payload ->> 'accountId' as account_id,
           payload ->> 'account' as account,
           payload ->> 'transactionTimestamp' as transaction_ts,
           payload ->> 'thresholdAmount' as threshold_amount_text,
           payload ->> 'alertAmount' as alert_amount_text,
           payload ->> 'previousBalance' as previous_balance_text,
           payload ->> 'threshold' as threshold_text,
           payload ->> 'accountStatus' as account_status,
           payload ->> 'processingCentre' as processing_centre,
           payload ->> 'accountCloseInd' as account_close_ind,
           payload ->> 'reasonCodes' as reason_codes,
           payload ->> 'reasonCode' as reason_code,
           payload ->> 'alertSent' as alert_sent,
           payload ->> 'sendAlertEligible' as send_alert_eligible,
           payload ->> 'active' as active,
           payload ->> 'optOutDate' as opt_out_date,
           payload ->> 'productType' as product_type
    from documents
), texts as (
    select feed, event_id, partition_date, payload, header,
           nullif(regexp_replace(columns(* exclude (feed, event_id, partition_date, payload, header)), '^ +$', ''), '')
    from members
)
select columns(lambda name: not ends_with(name, '_ts')),
       try_cast(regexp_extract(columns('_ts$'),
                               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$')
                as timestamptz),
       try_cast(regexp_extract(translate(columns('(.*)_text$'), ' ,$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$')
                as decimal(18, 2)) as "\1"
from texts
