SELECT seq, ts, smoke_level FROM smoke
