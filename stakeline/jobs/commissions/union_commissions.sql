-- Every commission row of the four views tagged with its view.
SELECT *, source_view AS _source FROM commissions
