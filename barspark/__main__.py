from barspark.cli import main

main()
