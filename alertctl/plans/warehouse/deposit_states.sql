-- Each account day of the deposit snapshot once, with its status label and restraints.
select distinct *,
       case when dep_acct_sts = 0 then 'Active'
            when dep_acct_sts = 2 then 'Dormant'
            when dep_acct_sts between 3 and 5 then 'Opened Today'
            when dep_acct_sts = 6 then 'Conversion Pending'
            when dep_acct_sts between 7 and 9 then 'Closed'
            when dep_acct_sts = 10 then 'OATS transferred 1st day non financial'
            when dep_acct_sts = 11 then 'OATS transferred end of 1st day after financials are processed'
            when dep_acct_sts = 12 then 'OATS transfer complete'
            when dep_acct_sts = 13 then 'OATS transfer non zero balance'
            else 'Unknown' end as account_status,
       (51 in (msg_cd1, msg_cd2, msg_cd3, msg_cd4, msg_cd5)) is true as deceased,
       (65 in (msg_cd1, msg_cd2, msg_cd3, msg_cd4, msg_cd5)) is true as closed_restraint
from deposit_daily
