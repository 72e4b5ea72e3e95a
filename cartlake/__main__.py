from cartlake.cli import main

raise SystemExit(main())
