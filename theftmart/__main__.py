from theftmart.cli import main

main()
