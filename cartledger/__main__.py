from cartledger.cli import main

main()
