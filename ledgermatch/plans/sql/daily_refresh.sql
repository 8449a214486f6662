-- needs: quality_report
select * from quality_report
