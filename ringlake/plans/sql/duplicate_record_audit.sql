SELECT min(struct_pack(p := "partition", o := "offset")).p AS first_partition,
       min(struct_pack(p := "partition", o := "offset")).o AS first_offset,
       count(*)::BIGINT AS copies,
       (epoch_ms(max(log_time)) - epoch_ms(min(log_time)))::BIGINT AS span_ms
FROM event_log GROUP BY "key", "value" HAVING count(*) >= 2
