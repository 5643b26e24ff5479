SELECT {{error_metrics}} FROM ({{stock_by_served}})
