import sys

from clinicmart.cli import main

sys.exit(main())
