from flowlake.cli import main

raise SystemExit(main())
