SELECT uid, mid, replace(tag, ',', ' ') AS tag, tagged_at FROM tag_log
