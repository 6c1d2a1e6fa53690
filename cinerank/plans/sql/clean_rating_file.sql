SELECT uid, mid, score, rated_at FROM rating_log WHERE uid <= 31199
