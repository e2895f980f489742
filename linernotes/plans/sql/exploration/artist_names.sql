SELECT id.val AS id, name.val AS name, realname.val AS real_name FROM nested_artist
