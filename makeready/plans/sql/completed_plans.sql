SELECT * FROM prepare_plans WHERE status = 'Concluído'
