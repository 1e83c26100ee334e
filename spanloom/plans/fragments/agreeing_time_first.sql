epoch_us(ts) = ts_ns // 1000 DESC, ts DESC
