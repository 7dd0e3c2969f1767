from bidyard.cli import main

raise SystemExit(main())
