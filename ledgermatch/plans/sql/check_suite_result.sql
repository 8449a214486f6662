-- needs: quality_report
select count(*) as checks, count(*) filter (status = 'pass') as passed, count(*) filter (status = 'fail') as failed,
    if(count(*) filter (status = 'fail') = 0, 'pass', 'fail') as overall
from quality_report
