from firmatlas.cli import main

raise SystemExit(main())
