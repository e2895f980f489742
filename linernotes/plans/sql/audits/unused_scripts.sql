-- with: release
SELECT code FROM flat_lookup WHERE list_name = 'script' EXCEPT SELECT script FROM release
