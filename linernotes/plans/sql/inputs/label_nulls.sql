SELECT label_id, nullif(COLUMNS(* EXCLUDE (label_id, gid, edits_pend, last_up)), '\N')
FROM flat_label
