from hirelake.cli import main

main()
