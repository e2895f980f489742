SELECT * EXCLUDE (gid, edits_pend, last_up) FROM flat_label
