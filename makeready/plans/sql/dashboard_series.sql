SELECT request_id, strftime(business_date, '%Y-%m-%dT00:00:00') AS data_conclusao,
       earned_h AS ho_diaria_realizada, earned_mtd_h AS ho_acumulada,
       target_h AS ho_meta_diaria, target_mtd_h AS ho_meta_acumulada
FROM dashboard_requests JOIN shift_report_refresh
  ON (coalesce(month_arg, '') = ''
      OR try_cast(regexp_extract(month_arg, '^ *[-+]?\d+ *$') AS BIGINT) = month(business_date))
 AND (coalesce(machine_arg, '') = '' OR machine_arg = machine)
 AND (coalesce(shift_arg, '') = '' OR shift_arg = shift)
