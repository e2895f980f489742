from linernotes.cli import main

raise SystemExit(main())
