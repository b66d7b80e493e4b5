from ledgerloom.cli import main

raise SystemExit(main())
