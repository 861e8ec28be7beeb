SELECT abrnr, COLUMNS('^mnt_') FROM ${account_profile}
